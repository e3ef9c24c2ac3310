, src AS (
  SELECT 'crime_reports_2010_2019' AS table_name, * FROM crime_reports_2010_2019
  UNION ALL BY NAME
  SELECT 'crime_reports_2020_on' AS table_name, * FROM crime_reports_2020_on
)
SELECT table_name, incident_id, 'date_reported' AS column_name, date_reported AS raw_value FROM src
WHERE date_reported IS NOT NULL AND try_strptime(date_reported, '%m/%d/%Y %I:%M:%S %p') IS NULL
UNION ALL
SELECT table_name, incident_id, 'date_occurred', date_occurred FROM src
WHERE date_occurred IS NOT NULL AND try_strptime(date_occurred, '%m/%d/%Y %I:%M:%S %p') IS NULL
