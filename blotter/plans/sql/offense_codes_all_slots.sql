, e AS (
  SELECT offense_code_1 AS offense_code, 1 AS slot FROM typed
  UNION ALL SELECT offense_code_2, 2 FROM typed
  UNION ALL SELECT offense_code_3, 3 FROM typed
  UNION ALL SELECT offense_code_4, 4 FROM typed
)
SELECT offense_code, CAST(slot AS INTEGER) AS slot, count(*) AS entry_count FROM e
WHERE offense_code IS NOT NULL GROUP BY ALL
