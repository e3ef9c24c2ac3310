, addressed AS (
  SELECT area, regexp_replace(trim(location, ' '), ' +', ' ', 'g') AS address, located, lat, lon FROM typed
),
numbered AS (
  SELECT *, TRY_CAST(regexp_extract(address, '(?s)^([0-9]{1,9}) (.+)$', 1) AS INTEGER) AS number,
    regexp_extract(address, '(?s)^([0-9]{1,9}) (.+)$', 2) AS street
  FROM addressed
),
lost AS (
  SELECT area, address, number, street, count(*) AS report_count FROM numbered WHERE NOT located
  GROUP BY ALL
),
candidates AS (
  SELECT l.area, l.address, k.lat, k.lon, count(*) AS n,
    CASE WHEN k.address = l.address THEN -1 ELSE abs(k.number - l.number) END AS gap,
    CASE WHEN k.address = l.address THEN 0 ELSE k.number END AS house
  FROM lost l JOIN numbered k ON k.located AND k.area = l.area
    AND (k.address = l.address OR k.street = l.street AND k.number IS NOT NULL AND l.number IS NOT NULL)
  GROUP BY ALL
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY area, address ORDER BY gap, house, n DESC, lat, lon) AS place
  FROM candidates
)
SELECT l.area, l.address, l.report_count, b.lat, b.lon, CAST(greatest(b.gap, 0) AS INTEGER) AS number_gap
FROM lost l LEFT JOIN best b ON b.area = l.area AND b.address = l.address AND b.place = 1
