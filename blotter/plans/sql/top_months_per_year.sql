, monthly AS (
  SELECT occ_year AS year, occ_month AS month, count(*) AS incident_count
  FROM enriched GROUP BY ALL
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY incident_count DESC) AS INTEGER) AS month_rank
  FROM monthly
)
SELECT year, month, incident_count, month_rank FROM ranked WHERE month_rank <= 3
ORDER BY year NULLS FIRST, month_rank, month
