, m AS (
  SELECT lat, lon, count(*) AS geocode_rows, count(DISTINCT zip_code) AS zip_codes FROM geocodes
  GROUP BY lat, lon HAVING count(*) >= 2
), r AS (SELECT lat, lon, count(*) AS n FROM reports GROUP BY lat, lon)
SELECT m.lat, m.lon, m.geocode_rows, m.zip_codes, CAST(coalesce(r.n, 0) AS BIGINT) AS report_rows,
       CAST(coalesce(r.n, 0) * (m.geocode_rows - 1) AS BIGINT) AS extra_rows
FROM m LEFT JOIN r ON m.lat = r.lat AND m.lon = r.lon
