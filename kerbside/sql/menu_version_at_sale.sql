-- Each fact line with the day-2 menu version in force at its order time; first versions are open to the past.
WITH v AS (
  SELECT *, CASE WHEN valid_from = min(valid_from) OVER (PARTITION BY menu_item_id)
                 THEN TIMESTAMP '0001-01-01 00:00:00' ELSE valid_from END AS eff_from
  FROM dim_menu_day2
)
SELECT c.order_detail_id, c.menu_item_id, c.order_ts, v.dim_menu_sk, v.valid_from, v.cost_of_goods_usd,
       CAST(round(v.cost_of_goods_usd * c.quantity, 2) AS DECIMAL(10,2)) AS cogs_amount
FROM classified c
LEFT JOIN v ON c.menu_item_id = v.menu_item_id AND v.eff_from <= c.order_ts AND c.order_ts < v.valid_to
WHERE c.reason IS NULL
