, n AS (SELECT CAST(try_strptime(date_occurred, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS d FROM crime_reports_2020_on)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS report_count
FROM n GROUP BY ALL
