SELECT occ_year AS year, occ_month AS month, count(*) AS report_count,
       count(*) FILTER (WHERE located) AS located_count
FROM typed WHERE firearm AND date_occurred IS NOT NULL GROUP BY ALL
