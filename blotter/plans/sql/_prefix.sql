-- Shared prefix of the reference SQL (DuckDB dialect) over the five input
-- tables registered as views under their names.  `typed` is every report
-- row with dates parsed and the derived fields the analyses use; `enriched`
-- adds the geocode and income lookups (left joins, not de-duplicated).
WITH reports AS (
  SELECT * FROM crime_reports_2010_2019
  UNION ALL BY NAME
  SELECT * FROM crime_reports_2020_on
),
typed AS (
  SELECT * REPLACE (
      CAST(try_strptime(date_reported, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS date_reported,
      CAST(try_strptime(date_occurred, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS date_occurred),
    CAST(year(CAST(try_strptime(date_occurred, '%m/%d/%Y %I:%M:%S %p') AS DATE)) AS INTEGER) AS occ_year,
    CAST(month(CAST(try_strptime(date_occurred, '%m/%d/%Y %I:%M:%S %p') AS DATE)) AS INTEGER) AS occ_month,
    CAST(time_occurred // 100 AS INTEGER) AS hour,
    CASE WHEN time_occurred IS NULL THEN NULL
         WHEN time_occurred // 100 >= 5 AND time_occurred // 100 < 12 THEN 'Morning'
         WHEN time_occurred // 100 >= 12 AND time_occurred // 100 < 17 THEN 'Afternoon'
         WHEN time_occurred // 100 >= 17 AND time_occurred // 100 < 21 THEN 'Evening'
         ELSE 'Night' END AS day_part,
    coalesce(starts_with(CAST(weapon_code AS VARCHAR), '1'), false) AS firearm,
    coalesce(lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0, false) AS located,
    CASE victim_descent WHEN 'W' THEN 'White' WHEN 'B' THEN 'Black'
         WHEN 'H' THEN 'Hispanic/Latin/Mexican' WHEN 'X' THEN 'Other' END AS descent
  FROM reports
),
enriched AS (
  SELECT t.*, g.zip_code, i.community, i.median_income_text,
    CASE WHEN regexp_full_match(replace(replace(i.median_income_text, '$', ''), ',', ''), '-?[0-9]+')
         THEN TRY_CAST(replace(replace(i.median_income_text, '$', ''), ',', '') AS INTEGER)
    END AS median_income
  FROM typed t
  LEFT JOIN geocodes g ON t.lat = g.lat AND t.lon = g.lon
  LEFT JOIN incomes i
    ON i.income_zip = CASE WHEN regexp_full_match(g.zip_code, '-?[0-9]+')
                           THEN TRY_CAST(g.zip_code AS INTEGER) END
),
stations_geo AS (
  SELECT precinct, division, station_lat, station_lon FROM stations
)
