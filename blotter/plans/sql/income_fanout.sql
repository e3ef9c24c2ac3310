, m AS (SELECT income_zip, count(*) AS income_rows FROM incomes GROUP BY income_zip HAVING count(*) >= 2),
g AS (
  SELECT CASE WHEN regexp_full_match(g.zip_code, '-?[0-9]+') THEN TRY_CAST(g.zip_code AS INTEGER) END AS z,
         count(*) AS n
  FROM reports r JOIN geocodes g ON r.lat = g.lat AND r.lon = g.lon GROUP BY 1
)
SELECT m.income_zip, m.income_rows, CAST(coalesce(g.n, 0) AS BIGINT) AS geocoded_rows,
       CAST(coalesce(g.n, 0) * (m.income_rows - 1) AS BIGINT) AS extra_rows
FROM m LEFT JOIN g ON g.z = m.income_zip
