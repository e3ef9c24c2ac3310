, s AS (
  SELECT count(*) AS all_rows,
         count(*) FILTER (WHERE premise_desc <> 'STREET') AS non_street,
         count(*) FILTER (WHERE premise_desc = 'STREET') AS street,
         (SELECT count(*) FROM (SELECT DISTINCT day_part FROM enriched WHERE premise_desc = 'STREET')) AS grouped
  FROM enriched
)
SELECT 'all' AS stage, CAST(all_rows AS BIGINT) AS row_count FROM s
UNION ALL SELECT 'non_street', CAST(non_street AS BIGINT) FROM s
UNION ALL SELECT 'street', CAST(street AS BIGINT) FROM s
UNION ALL SELECT 'bucketed', CAST(street AS BIGINT) FROM s
UNION ALL SELECT 'grouped', CAST(grouped AS BIGINT) FROM s
