SELECT incident_id, date_reported, date_occurred, time_occurred, area, area_name,
       reporting_district, offense_part, offense_code, offense_desc, mo_codes, victim_age,
       victim_sex, victim_descent, premise_code, premise_desc, weapon_code, weapon_desc,
       status, status_desc, offense_code_1, offense_code_2, offense_code_3, offense_code_4,
       location, cross_street, t.lat, t.lon, g.zip_code, i.community, i.median_income_text
FROM (SELECT * REPLACE (
        CAST(try_strptime(date_reported, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS date_reported,
        CAST(try_strptime(date_occurred, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS date_occurred)
      FROM crime_reports_2020_on) t
LEFT JOIN geocodes g ON t.lat = g.lat AND t.lon = g.lon
LEFT JOIN incomes i
  ON i.income_zip = CASE WHEN regexp_full_match(g.zip_code, '-?[0-9]+')
                         THEN TRY_CAST(g.zip_code AS INTEGER) END
