, elig AS (
  SELECT occ_year AS year, zip_code, max(median_income) AS median_income FROM enriched
  WHERE occ_year IS NOT NULL AND median_income IS NOT NULL AND zip_code IS NOT NULL
    AND victim_descent IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY median_income DESC, zip_code ASC) AS r,
            row_number() OVER (PARTITION BY year ORDER BY median_income ASC, zip_code DESC) AS p
  FROM elig
), zips AS (SELECT year, zip_code FROM ranked WHERE r <= 3 OR p <= 3)
SELECT e.occ_year AS year, e.descent, count(*) AS incident_count
FROM enriched e SEMI JOIN zips z ON e.occ_year = z.year AND e.zip_code = z.zip_code
WHERE e.descent IS NOT NULL
GROUP BY ALL
