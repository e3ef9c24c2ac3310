SELECT victim_descent, count(*) AS report_count,
       count(*) FILTER (WHERE victim_age > 0) AS known_age_count,
       avg(victim_age) FILTER (WHERE victim_age > 0) AS avg_age
FROM typed GROUP BY victim_descent
