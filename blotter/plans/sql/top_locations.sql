, c AS (SELECT location, count(*) AS report_count, count(DISTINCT area) AS areas FROM typed GROUP BY location),
r AS (SELECT *, CAST(rank() OVER (ORDER BY report_count DESC) AS INTEGER) AS location_rank FROM c)
SELECT location, report_count, areas, location_rank FROM r WHERE location_rank <= 10
