, g AS (SELECT DISTINCT lat, lon FROM geocodes),
r AS (
  SELECT t.area, t.lat, t.lon, t.located, g.lat IS NOT NULL AS matched FROM typed t
  LEFT JOIN g ON t.lat = g.lat AND t.lon = g.lon
)
SELECT area, count(*) FILTER (WHERE located) AS located_count,
       count(*) FILTER (WHERE located AND NOT matched) AS unmatched_count,
       count(DISTINCT (lat, lon)) FILTER (WHERE located AND NOT matched) AS unmatched_pairs
FROM r GROUP BY area
