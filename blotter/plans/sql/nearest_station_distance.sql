, pairs AS (
  SELECT r.rid, r.incident_id, r.area, s.precinct,
         2 * 6371.0 * asin(sqrt(least(1.0,
           pow(sin((radians(s.station_lat) - radians(r.lat)) / 2), 2)
           + cos(radians(r.lat)) * cos(radians(s.station_lat))
             * pow(sin((radians(s.station_lon) - radians(r.lon)) / 2), 2)))) AS km
  FROM (SELECT row_number() OVER () AS rid, * FROM typed WHERE located) r
  CROSS JOIN stations_geo s
), best AS (
  SELECT rid, any_value(incident_id) AS incident_id, any_value(area) AS area,
         arg_min(precinct, (km, precinct)) AS nearest_precinct, min(km) AS nearest_km,
         min(km) FILTER (WHERE precinct = area) AS own_km
  FROM pairs GROUP BY rid
)
SELECT incident_id, area, nearest_precinct, nearest_km, own_km,
       coalesce(nearest_precinct = area, false) AS own_is_nearest
FROM best
