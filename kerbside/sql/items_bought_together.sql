-- Pairs of menu items held by one order, with their lift over chance.
WITH held AS (
  SELECT DISTINCT f.order_id, m.menu_item_id FROM fact_order_line f JOIN dim_menu m ON f.dim_menu_sk = m.dim_menu_sk
),
per_item AS (SELECT menu_item_id, count(*) AS orders FROM held GROUP BY menu_item_id),
pairs AS (
  SELECT a.menu_item_id AS item_a, b.menu_item_id AS item_b, count(*) AS together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.menu_item_id < b.menu_item_id
  GROUP BY ALL
)
SELECT p.item_a, p.item_b, ma.menu_item_name, mb.menu_item_name, a.orders, b.orders, p.together,
       CAST(p.together * (SELECT count(DISTINCT order_id) FROM held) AS DOUBLE) / CAST(a.orders * b.orders AS DOUBLE)
FROM pairs p
JOIN per_item a ON p.item_a = a.menu_item_id JOIN per_item b ON p.item_b = b.menu_item_id
JOIN dim_menu ma ON p.item_a = ma.menu_item_id JOIN dim_menu mb ON p.item_b = mb.menu_item_id
