SELECT zip_code, count(*) AS incident_count, count(DISTINCT community) AS communities,
       max(median_income) AS median_income
FROM enriched GROUP BY zip_code
ORDER BY median_income DESC NULLS LAST, zip_code
