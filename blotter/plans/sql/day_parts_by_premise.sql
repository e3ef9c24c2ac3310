SELECT premise_desc, day_part, count(*) AS incident_count FROM enriched GROUP BY ALL
