, geo_rows AS (
  SELECT count(*) AS n FROM reports r LEFT JOIN geocodes g ON r.lat = g.lat AND r.lon = g.lon
), e AS (
  SELECT count(*) AS n, count(zip_code) AS zip, count(community) AS community FROM enriched
)
SELECT 'extract_2010_2019' AS stage, CAST((SELECT count(*) FROM crime_reports_2010_2019) AS BIGINT) AS row_count
UNION ALL SELECT 'extract_2020_on', (SELECT count(*) FROM crime_reports_2020_on)
UNION ALL SELECT 'union', (SELECT count(*) FROM reports)
UNION ALL SELECT 'with_geocode', (SELECT n FROM geo_rows)
UNION ALL SELECT 'with_income', (SELECT n FROM e)
UNION ALL SELECT 'zip_present', (SELECT zip FROM e)
UNION ALL SELECT 'zip_missing', (SELECT n - zip FROM e)
UNION ALL SELECT 'community_present', (SELECT community FROM e)
UNION ALL SELECT 'community_missing', (SELECT n - community FROM e)
UNION ALL SELECT 'distinct_coordinates', (SELECT count(*) FROM (SELECT DISTINCT lat, lon FROM reports))
