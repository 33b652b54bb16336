-- Members by month of first purchase and how many of them buy in each later month.
WITH used AS (
  SELECT f.dim_customer_sk AS member, d.month_start_date AS month, f.line_price
  FROM fact_order_line f JOIN dim_date d ON f.dim_date_sk = d.dim_date_sk
  WHERE f.dim_customer_sk IS NOT NULL
),
firsts AS (SELECT member, min(month) AS cohort_month FROM used GROUP BY member),
sizes AS (SELECT cohort_month, count(*) AS members FROM firsts GROUP BY cohort_month),
months AS (
  SELECT DISTINCT month_start_date AS month FROM dim_date WHERE month_start_date <= (SELECT max(month) FROM used)
),
active AS (
  SELECT c.cohort_month, u.month, count(DISTINCT u.member) AS active_members, sum(u.line_price) AS revenue
  FROM used u JOIN firsts c ON u.member = c.member GROUP BY ALL
)
SELECT s.cohort_month, date_diff('month', s.cohort_month, m.month) AS months_since, s.members,
       coalesce(a.active_members, 0) AS active_members,
       CAST(((coalesce(a.active_members, 0) * 20000 + s.members) // (2 * s.members)) * 0.01 AS DECIMAL(5,2)) AS retention_pct,
       CAST(coalesce(a.revenue, 0) AS DECIMAL(38,2)) AS revenue
FROM sizes s JOIN months m ON m.month >= s.cohort_month
LEFT JOIN active a ON a.cohort_month = s.cohort_month AND a.month = m.month
