SELECT CASE WHEN time_occurred IS NULL THEN NULL
            WHEN time_occurred // 100 >= 5 AND time_occurred // 100 < 12 THEN 'Morning'
            WHEN time_occurred // 100 >= 12 AND time_occurred // 100 < 17 THEN 'Afternoon'
            WHEN time_occurred // 100 >= 17 AND time_occurred // 100 < 21 THEN 'Evening'
            ELSE 'Night' END AS day_part,
       count(*) AS report_count
FROM crime_reports_2020_on WHERE premise_desc = 'STREET' GROUP BY ALL
