, elig AS (
  SELECT zip_code, max(median_income) AS median_income FROM enriched
  WHERE occ_year = 2015 AND median_income IS NOT NULL AND zip_code IS NOT NULL
    AND victim_descent IS NOT NULL
  GROUP BY zip_code
), top AS (SELECT zip_code FROM elig ORDER BY median_income DESC, zip_code ASC LIMIT 3),
bottom AS (SELECT zip_code FROM elig ORDER BY median_income ASC, zip_code DESC LIMIT 3),
zips AS (SELECT zip_code FROM top UNION SELECT zip_code FROM bottom),
geo AS (
  SELECT count(*) AS row_count, count(g.lat) AS matched_count, sum(r.incident_id) AS id_total
  FROM reports r LEFT JOIN geocodes g ON r.lat = g.lat AND r.lon = g.lon
), inc AS (
  SELECT count(*) AS row_count, count(community) AS matched_count, sum(incident_id) AS id_total
  FROM enriched
), zs AS (
  SELECT count(*) AS row_count, count(*) AS matched_count, sum(incident_id) AS id_total
  FROM enriched e JOIN zips z ON e.zip_code = z.zip_code WHERE e.occ_year = 2015
), st AS (
  SELECT count(*) AS row_count, count(*) AS matched_count, sum(incident_id) AS id_total
  FROM enriched e JOIN stations s ON e.area = s.precinct
  WHERE e.date_occurred IS NOT NULL AND e.located AND e.firearm
), j AS (
  SELECT 'geocode' AS join_name, * FROM geo UNION ALL SELECT 'income', * FROM inc
  UNION ALL SELECT 'zip_set', * FROM zs UNION ALL SELECT 'station', * FROM st
)
SELECT j.join_name, s.strategy, j.row_count, j.matched_count,
  CAST(((j.id_total + 9223372036854775808) % 18446744073709551616 + 18446744073709551616)
    % 18446744073709551616 - 9223372036854775808 AS BIGINT) AS id_sum
FROM j CROSS JOIN (VALUES ('broadcast'), ('merge'), ('shuffle_hash'), ('shuffle_replicate_nl')) s(strategy)
