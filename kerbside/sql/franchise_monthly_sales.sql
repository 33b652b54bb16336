-- Orders, revenue and margin per franchise and month of the order.
WITH owners AS (
  SELECT franchise_id, min(trim(first_name, ' ') || ' ' || trim(last_name, ' ')) AS owner_name
  FROM franchise GROUP BY franchise_id
  HAVING count(DISTINCT trim(first_name, ' ') || ' ' || trim(last_name, ' ')) = 1
),
sales AS (
  SELECT t.franchise_id, d.month_start_date, count(DISTINCT f.truck_id) AS trucks, count(DISTINCT f.order_id) AS orders,
         CAST(sum(f.line_price) AS DECIMAL(38,2)) AS revenue, CAST(sum(f.cogs_amount) AS DECIMAL(38,2)) AS cogs
  FROM fact_order_line f
  LEFT JOIN truck t ON f.truck_id = t.truck_id
  LEFT JOIN dim_date d ON f.dim_date_sk = d.dim_date_sk
  GROUP BY t.franchise_id, d.month_start_date
)
SELECT s.franchise_id, s.month_start_date, o.owner_name, s.trucks, s.orders, s.revenue AS total_revenue,
       s.revenue - s.cogs AS total_margin,
       CASE WHEN s.revenue != 0 THEN CAST(sign(s.revenue - s.cogs) * sign(s.revenue) *
         ((CAST(abs(s.revenue - s.cogs) * 100 AS HUGEINT) * 20000 + CAST(abs(s.revenue) * 100 AS HUGEINT))
          // (CAST(abs(s.revenue) * 100 AS HUGEINT) * 2)) AS DECIMAL(36,0)) * 0.01 END AS margin_pct
FROM sales s LEFT JOIN owners o ON s.franchise_id = o.franchise_id
