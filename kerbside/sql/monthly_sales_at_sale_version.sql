-- The monthly report with item attributes and cost from the menu version in force at sale.
WITH v AS (
  SELECT *, CASE WHEN valid_from = min(valid_from) OVER (PARTITION BY menu_item_id)
                 THEN TIMESTAMP '0001-01-01 00:00:00' ELSE valid_from END AS eff_from
  FROM dim_menu_day2
), s AS (
  SELECT d.year, d.quarter, d.month_name, d.month_start_date, l.city, l.country, v.menu_item_name,
         v.item_category, v.item_subcategory, v.truck_brand_name,
         CAST(sum(c.quantity) AS BIGINT) AS total_quantity_sold,
         CAST(sum(c.price) AS DECIMAL(38,2)) AS total_revenue,
         CAST(sum(CAST(round(v.cost_of_goods_usd * c.quantity, 2) AS DECIMAL(10,2))) AS DECIMAL(38,2)) AS total_cogs
  FROM classified c
  JOIN v ON c.menu_item_id = v.menu_item_id AND v.eff_from <= c.order_ts AND c.order_ts < v.valid_to
  JOIN dim_date d ON CAST(c.order_ts AS DATE) = d.date
  JOIN dim_location l ON c.location_id = l.location_id
  WHERE c.reason IS NULL
  GROUP BY ALL
)
SELECT *, CAST(total_revenue - total_cogs AS DECIMAL(38,2)) AS total_margin,
       CASE WHEN total_revenue <> 0 AND total_cogs IS NOT NULL THEN
         CAST(CAST(CASE WHEN sign(total_revenue - total_cogs) * sign(total_revenue) < 0 THEN -1 ELSE 1 END
           * ((abs(CAST((total_revenue - total_cogs) * 100 AS HUGEINT)) * 20000 + abs(CAST(total_revenue * 100 AS HUGEINT)))
              // (2 * abs(CAST(total_revenue * 100 AS HUGEINT)))) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))
       END AS margin_pct
FROM s
