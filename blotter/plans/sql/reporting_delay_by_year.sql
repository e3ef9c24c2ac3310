, d AS (
  SELECT CAST(year(date_reported) AS INTEGER) AS year,
         CAST(date_diff('day', date_occurred, date_reported) AS INTEGER) AS delay
  FROM typed WHERE date_reported IS NOT NULL AND date_occurred IS NOT NULL
)
SELECT year, count(*) AS report_count, avg(delay) AS avg_delay_days,
       max(delay) AS max_delay_days, count(*) FILTER (WHERE delay > 365) AS late_count,
       count(*) FILTER (WHERE delay < 0) AS negative_count
FROM d GROUP BY year
