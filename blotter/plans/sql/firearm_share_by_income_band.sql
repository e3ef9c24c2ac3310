, zips AS (
  SELECT zip_code, max(median_income) AS income FROM enriched
  WHERE median_income IS NOT NULL AND zip_code IS NOT NULL GROUP BY zip_code
), bands AS (
  SELECT zip_code, CAST(1 + (10 * (SELECT count(*) FROM zips p WHERE p.income < z.income))
                        // (SELECT count(*) FROM zips) AS INTEGER) AS income_band
  FROM zips z
)
SELECT occ_year AS year, income_band, count(*) AS row_count,
       count(*) FILTER (WHERE firearm) AS firearm_count,
       count(*) FILTER (WHERE firearm) / count(*) AS firearm_share
FROM enriched JOIN bands USING (zip_code)
WHERE occ_year IS NOT NULL
GROUP BY ALL
