, d AS (
  SELECT r.area, r.offense_part,
         2 * 6371.0 * asin(sqrt(least(1.0,
           pow(sin((radians(s.station_lat) - radians(r.lat)) / 2), 2)
           + cos(radians(r.lat)) * cos(radians(s.station_lat))
             * pow(sin((radians(s.station_lon) - radians(r.lon)) / 2), 2)))) AS km
  FROM typed r JOIN stations_geo s ON r.area = s.precinct WHERE r.located
)
SELECT area, offense_part, count(*) AS report_count, round(avg(km), 3) AS avg_distance_km,
       max(km) AS max_distance_km
FROM d GROUP BY ALL
