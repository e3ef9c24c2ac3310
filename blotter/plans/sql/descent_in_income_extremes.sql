, elig AS (
  SELECT zip_code, max(median_income) AS median_income FROM enriched
  WHERE occ_year = 2015 AND median_income IS NOT NULL AND zip_code IS NOT NULL
    AND victim_descent IS NOT NULL
  GROUP BY zip_code
), top AS (SELECT * FROM elig ORDER BY median_income DESC, zip_code ASC LIMIT 3),
bottom AS (SELECT * FROM elig ORDER BY median_income ASC, zip_code DESC LIMIT 3),
zips AS (SELECT zip_code FROM top UNION SELECT zip_code FROM bottom)
SELECT descent, count(*) AS incident_count FROM enriched
WHERE occ_year = 2015 AND zip_code IN (SELECT zip_code FROM zips) AND descent IS NOT NULL
GROUP BY descent ORDER BY incident_count DESC
