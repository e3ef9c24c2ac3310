, c AS (SELECT area, occ_year AS year, count(*) AS report_count FROM typed GROUP BY ALL)
SELECT area, year, report_count,
       report_count / sum(report_count) OVER (PARTITION BY year) AS year_share
FROM c
