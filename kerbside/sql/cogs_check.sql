-- Day-2 fact lines with a menu key, and those whose cost of goods is more than a cent off their version's cost.
SELECT count(*) AS checked_rows,
       count(*) FILTER (WHERE abs(f.cogs_amount - m.cost_of_goods_usd * f.quantity) > 0.01
                        OR (f.cogs_amount IS NULL) <> (m.cost_of_goods_usd * f.quantity IS NULL)) AS mismatched_rows,
       CASE WHEN count(*) FILTER (WHERE abs(f.cogs_amount - m.cost_of_goods_usd * f.quantity) > 0.01
                        OR (f.cogs_amount IS NULL) <> (m.cost_of_goods_usd * f.quantity IS NULL)) = 0
            THEN 'PASS' ELSE 'FAIL' END AS status
FROM fact_day2 f LEFT JOIN dim_menu_day2 m ON f.dim_menu_sk = m.dim_menu_sk
WHERE f.dim_menu_sk IS NOT NULL
