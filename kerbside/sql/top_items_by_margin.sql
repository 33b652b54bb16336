-- The ten items with the highest margin percent over all months; ties by the group keys.
WITH g AS (
  SELECT menu_item_name, item_category, truck_brand_name, CAST(sum(total_quantity_sold) AS BIGINT) AS qty,
         CAST(sum(total_revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(total_margin) AS DECIMAL(38,2)) AS margin
  FROM rpt_monthly_menu_sales GROUP BY menu_item_name, item_category, truck_brand_name
), p AS (
  SELECT *, CASE WHEN revenue <> 0 AND margin IS NOT NULL THEN
           CAST(CAST(CASE WHEN sign(margin) * sign(revenue) < 0 THEN -1 ELSE 1 END
             * ((abs(CAST(margin * 100 AS HUGEINT)) * 20000 + abs(CAST(revenue * 100 AS HUGEINT)))
                // (2 * abs(CAST(revenue * 100 AS HUGEINT)))) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))
         END AS margin_pct
  FROM g
)
SELECT * FROM p
ORDER BY margin_pct DESC NULLS LAST, menu_item_name NULLS FIRST, item_category NULLS FIRST, truck_brand_name NULLS FIRST
LIMIT 10
