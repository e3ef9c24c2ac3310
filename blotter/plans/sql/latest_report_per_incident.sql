, v AS (
  SELECT incident_id, 'crime_reports_2010_2019' AS source_table, 0 AS source_rank, status,
         status_desc, area, CAST(try_strptime(date_reported, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS date_reported
  FROM crime_reports_2010_2019
  UNION ALL
  SELECT incident_id, 'crime_reports_2020_on', 1, status, status_desc, area,
         CAST(try_strptime(date_reported, '%m/%d/%Y %I:%M:%S %p') AS DATE)
  FROM crime_reports_2020_on
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY incident_id
      ORDER BY source_rank DESC, status DESC NULLS LAST, status_desc DESC NULLS LAST,
               area DESC NULLS LAST, date_reported DESC NULLS LAST) AS pos
  FROM v
)
SELECT incident_id, source_table, status, status_desc, area, date_reported
FROM ranked WHERE pos = 1
