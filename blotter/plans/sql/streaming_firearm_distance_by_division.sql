, r AS (
  SELECT * FROM crime_reports_2020_on
  WHERE try_strptime(date_occurred, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
    AND lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0
    AND starts_with(CAST(weapon_code AS VARCHAR), '1')
)
SELECT s.division, count(*) AS report_count,
       round(avg(2 * 6371.0 * asin(sqrt(least(1.0,
           pow(sin((radians(s.station_lat) - radians(r.lat)) / 2), 2)
           + cos(radians(r.lat)) * cos(radians(s.station_lat))
             * pow(sin((radians(s.station_lon) - radians(r.lon)) / 2), 2))))), 3) AS avg_distance_km
FROM r JOIN stations s ON r.area = s.precinct GROUP BY s.division
