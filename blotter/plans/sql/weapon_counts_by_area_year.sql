SELECT area, occ_year AS year, count(*) AS report_count, count(weapon_code) AS weapon_count,
       count(*) FILTER (WHERE firearm) AS firearm_count
FROM typed GROUP BY ALL
