, src AS (
  SELECT 'crime_reports_2010_2019' AS table_name, * FROM crime_reports_2010_2019
  UNION ALL BY NAME
  SELECT 'crime_reports_2020_on' AS table_name, * FROM crime_reports_2020_on
), p AS (
  SELECT *, CAST(try_strptime(date_occurred, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS occ,
            CAST(try_strptime(date_reported, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS rep
  FROM src
), base AS (
  SELECT table_name, count(*) AS row_count,
    count(*) FILTER (WHERE date_occurred IS NOT NULL AND occ IS NULL) AS bad_date_occurred,
    count(*) FILTER (WHERE date_reported IS NOT NULL AND rep IS NULL) AS bad_date_reported,
    count(*) FILTER (WHERE date_occurred IS NULL) AS null_date_occurred,
    count(*) FILTER (WHERE rep < occ) AS reported_before_occurred,
    count(*) FILTER (WHERE lat = 0 OR lon = 0) AS zero_coordinates,
    count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS null_coordinates
  FROM p GROUP BY table_name
), dist AS (
  SELECT table_name, count(*) AS distinct_row_count FROM (SELECT DISTINCT * FROM src) GROUP BY table_name
), rep_ids AS (
  SELECT table_name, count(*) AS repeated_id_count FROM (
    SELECT table_name, incident_id FROM src GROUP BY ALL HAVING count(*) > 1) GROUP BY table_name
)
SELECT b.table_name, b.row_count, d.distinct_row_count, coalesce(r.repeated_id_count, 0) AS repeated_id_count,
       b.bad_date_occurred, b.bad_date_reported, b.null_date_occurred, b.reported_before_occurred,
       b.zero_coordinates, b.null_coordinates
FROM base b JOIN dist d USING (table_name) LEFT JOIN rep_ids r USING (table_name)
