SELECT day_part, count(*) AS incident_count FROM enriched WHERE premise_desc = 'STREET'
GROUP BY ALL ORDER BY incident_count DESC
