, elig AS (
  SELECT zip_code, max(median_income) AS median_income FROM enriched
  WHERE occ_year = 2015 AND median_income IS NOT NULL AND zip_code IS NOT NULL
    AND victim_descent IS NOT NULL
  GROUP BY zip_code
), top AS (SELECT zip_code FROM elig ORDER BY median_income DESC, zip_code ASC LIMIT 3),
bottom AS (SELECT zip_code FROM elig ORDER BY median_income ASC, zip_code DESC LIMIT 3),
zips AS (
  SELECT zip_code, CASE WHEN bool_or(t) THEN 'top' ELSE 'bottom' END AS extreme
  FROM (SELECT zip_code, true AS t FROM top UNION ALL SELECT zip_code, false FROM bottom)
  GROUP BY zip_code
)
SELECT z.zip_code, z.extreme, count(*) AS row_count, count(*) FILTER (WHERE e.firearm) AS firearm_count
FROM enriched e JOIN zips z ON e.zip_code = z.zip_code
WHERE e.occ_year = 2015
GROUP BY ALL
