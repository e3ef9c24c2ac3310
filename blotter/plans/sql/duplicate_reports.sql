, src AS (
  SELECT 'crime_reports_2010_2019' AS table_name, * FROM crime_reports_2010_2019
  UNION ALL BY NAME
  SELECT 'crime_reports_2020_on' AS table_name, * FROM crime_reports_2020_on
)
SELECT table_name, incident_id, count(*) AS copies FROM src
GROUP BY table_name, incident_id, date_reported, date_occurred, time_occurred, area, area_name, reporting_district,
         offense_part, offense_code, offense_desc, mo_codes, victim_age, victim_sex, victim_descent,
         premise_code, premise_desc, weapon_code, weapon_desc, status, status_desc, offense_code_1,
         offense_code_2, offense_code_3, offense_code_4, location, cross_street, lat, lon
HAVING count(*) >= 2
