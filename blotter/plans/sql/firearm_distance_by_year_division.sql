-- include: _firearm_distances
SELECT year, division, round(avg(distance_km), 3) AS avg_distance_km,
       count(incident_id) AS incident_count
FROM dist GROUP BY ALL
