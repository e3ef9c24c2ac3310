SELECT DISTINCT * FROM crime_reports_2020_on
