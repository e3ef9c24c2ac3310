, src AS (
  SELECT 'crime_reports_2010_2019' AS table_name, lat, lon FROM crime_reports_2010_2019
  UNION ALL
  SELECT 'crime_reports_2020_on', lat, lon FROM crime_reports_2020_on
), e AS (
  SELECT s.table_name, g.zip_code, i.community, i.median_income_text
  FROM src s
  LEFT JOIN geocodes g ON s.lat = g.lat AND s.lon = g.lon
  LEFT JOIN incomes i
    ON i.income_zip = CASE WHEN regexp_full_match(g.zip_code, '-?[0-9]+')
                           THEN TRY_CAST(g.zip_code AS INTEGER) END
)
SELECT e.table_name, r.report_count, count(*) AS enriched_rows, count(zip_code) AS zip_present,
       count(community) AS community_present,
       count(CASE WHEN regexp_full_match(replace(replace(median_income_text, '$', ''), ',', ''), '-?[0-9]+')
                  THEN TRY_CAST(replace(replace(median_income_text, '$', ''), ',', '') AS INTEGER) END)
         AS income_readable
FROM e JOIN (SELECT table_name, count(*) AS report_count FROM src GROUP BY table_name) r USING (table_name)
GROUP BY e.table_name, r.report_count
