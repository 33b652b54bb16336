-- Lines whose cost differs with and without the menu snapshot of July 2022, by month and item.
WITH dated AS (
  SELECT 1 AS n, TIMESTAMP '2022-01-01' AS since, menu_item_id, cost_of_goods_usd FROM stg_menu_days WHERE day = 1
  UNION SELECT 2, TIMESTAMP '2022-07-01', menu_item_id, cost_of_goods_usd FROM stg_menu_days WHERE day = 2
  UNION SELECT 3, TIMESTAMP '2023-01-01', menu_item_id, cost_of_goods_usd FROM stg_menu_days WHERE day = 1
), cost AS (
  SELECT c.order_detail_id, c.menu_item_id, CAST(date_trunc('month', c.order_ts) AS DATE) AS month_start_date,
         CAST(round(c.quantity * CASE WHEN count(*) FILTER (d.since <= c.order_ts) > 0
           THEN arg_max(struct_pack(v := d.cost_of_goods_usd), d.since) FILTER (d.since <= c.order_ts)
           ELSE arg_min(struct_pack(v := d.cost_of_goods_usd), d.since) END.v, 2) AS DECIMAL(10,2)) AS cogs_after,
         CAST(round(c.quantity * CASE WHEN count(*) FILTER (d.since <= c.order_ts AND d.n <> 2) > 0
           THEN arg_max(struct_pack(v := d.cost_of_goods_usd), d.since) FILTER (d.since <= c.order_ts AND d.n <> 2)
           ELSE arg_min(struct_pack(v := d.cost_of_goods_usd), d.since) FILTER (d.n <> 2) END.v, 2) AS DECIMAL(10,2)) AS cogs_before
  FROM classified c JOIN dated d USING (menu_item_id)
  WHERE c.reason IS NULL
  GROUP BY c.order_detail_id, c.menu_item_id, c.order_ts, c.quantity
)
SELECT month_start_date, menu_item_id, count(*) AS lines, CAST(sum(cogs_before) AS DECIMAL(38,2)) AS cogs_before,
       CAST(sum(cogs_after) AS DECIMAL(38,2)) AS cogs_after
FROM cost WHERE cogs_before IS DISTINCT FROM cogs_after
GROUP BY ALL
