, c AS (SELECT area, status, count(*) AS report_count FROM typed GROUP BY ALL)
SELECT area, status, report_count, report_count / sum(report_count) OVER (PARTITION BY area) AS area_share
FROM c
