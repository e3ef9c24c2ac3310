-- include: _firearm_distances
SELECT division, CAST(floor(distance_km) AS INTEGER) AS km_bin, count(*) AS incident_count
FROM dist GROUP BY ALL
