, t AS (SELECT max(date_reported) AS t FROM typed),
counted AS (
  SELECT area, offense_code,
    count(DISTINCT incident_id) FILTER (WHERE date_reported > t - 28) AS last_28_days,
    count(DISTINCT incident_id) FILTER (WHERE date_reported BETWEEN t - 55 AND t - 28) AS prior_28_days,
    count(DISTINCT incident_id) FILTER (WHERE year(date_reported) = year(t)) AS year_to_date,
    count(DISTINCT incident_id) FILTER (
      WHERE year(date_reported) = year(t) - 1
        AND (month(date_reported), day(date_reported)) <= (month(t), day(t))) AS last_year_to_date
  FROM typed, t WHERE date_reported IS NOT NULL
  GROUP BY GROUPING SETS ((area, offense_code), (area), (offense_code), ())
)
SELECT *, CASE WHEN last_year_to_date > 0
               THEN 100.0 * (year_to_date - last_year_to_date) / last_year_to_date END AS ytd_change_pct
FROM counted
WHERE last_28_days + prior_28_days + year_to_date + last_year_to_date > 0
