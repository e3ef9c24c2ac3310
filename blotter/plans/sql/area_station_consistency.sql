, n AS (SELECT area, area_name, count(*) AS n FROM typed GROUP BY ALL)
SELECT n.area, CAST(sum(n.n) AS BIGINT) AS report_count, count(n.area_name) AS area_names,
       max(s.division) AS division,
       CAST(coalesce(sum(n.n) FILTER (WHERE n.area_name = s.division), 0) AS BIGINT) AS matching_reports
FROM n LEFT JOIN stations s ON n.area = s.precinct
GROUP BY n.area
