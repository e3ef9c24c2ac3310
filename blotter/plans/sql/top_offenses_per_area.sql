, c AS (SELECT area, offense_code, count(*) AS report_count FROM typed GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY area ORDER BY report_count DESC) AS INTEGER) AS offense_rank FROM c)
SELECT area, offense_code, report_count, offense_rank FROM r WHERE offense_rank <= 3
