, dist AS (
  SELECT e.incident_id, e.date_occurred, e.occ_year AS year, e.weapon_code, s.division,
         e.lat, e.lon, s.station_lat, s.station_lon,
         2 * 6371.0 * asin(sqrt(least(1.0,
           pow(sin((radians(s.station_lat) - radians(e.lat)) / 2), 2)
           + cos(radians(e.lat)) * cos(radians(s.station_lat))
             * pow(sin((radians(s.station_lon) - radians(e.lon)) / 2), 2)))) AS distance_km
  FROM enriched e JOIN stations_geo s ON e.area = s.precinct
  WHERE e.date_occurred IS NOT NULL AND e.located AND e.firearm
)
