-- include: _firearm_distances
SELECT incident_id, date_occurred, year, weapon_code, division, lat, lon, station_lat,
       station_lon, distance_km
FROM dist
