-- Version history after three days: menu, the next snapshot, then menu again at 2023-04-03.
WITH src AS (
  SELECT DISTINCT * EXCLUDE (day, _load_ts, _source_table) FROM stg_menu_days WHERE day = 1
), cur AS (
  SELECT * FROM dim_menu_day2 WHERE is_current
), j AS (
  SELECT c.dim_menu_sk AS t_sk, s.menu_item_id AS s_id, c.menu_item_id AS t_id,
         coalesce(c.menu_item_name <> s.menu_item_name OR c.item_category <> s.item_category
                  OR c.item_subcategory <> s.item_subcategory OR c.cost_of_goods_usd <> s.cost_of_goods_usd
                  OR c.sale_price_usd <> s.sale_price_usd, false) AS chg
  FROM cur c FULL JOIN src s ON c.menu_item_id = s.menu_item_id
), history AS (
  SELECT dim_menu_sk, menu_item_id, menu_item_name, item_category, item_subcategory, cost_of_goods_usd,
         sale_price_usd, valid_from, valid_to, is_current, _dw_update_ts
  FROM dim_menu_day2 WHERE NOT is_current
), kept AS (
  SELECT d.dim_menu_sk, d.menu_item_id, d.menu_item_name, d.item_category, d.item_subcategory,
         d.cost_of_goods_usd, d.sale_price_usd, d.valid_from,
         CASE WHEN j.chg THEN TIMESTAMP '2023-04-03 00:00:00' ELSE d.valid_to END AS valid_to,
         CASE WHEN j.chg THEN false ELSE d.is_current END AS is_current,
         CASE WHEN j.chg THEN TIMESTAMP '2023-04-03 00:00:00' ELSE d._dw_update_ts END AS _dw_update_ts
  FROM cur d JOIN j ON j.t_sk = d.dim_menu_sk
), opened AS (
  SELECT s.* FROM src s JOIN j ON j.s_id = s.menu_item_id WHERE j.t_id IS NULL OR j.chg
)
SELECT * FROM history
UNION ALL SELECT * FROM kept
UNION ALL
SELECT (SELECT max(dim_menu_sk) FROM dim_menu_day2)
         + row_number() OVER (ORDER BY menu_item_id NULLS FIRST, menu_id NULLS FIRST, menu_type_id NULLS FIRST,
             menu_type NULLS FIRST, truck_brand_name NULLS FIRST, menu_item_name NULLS FIRST,
             item_category NULLS FIRST, item_subcategory NULLS FIRST, cost_of_goods_usd NULLS FIRST,
             sale_price_usd NULLS FIRST, is_dairy_free_flag NULLS FIRST, is_gluten_free_flag NULLS FIRST,
             is_healthy_flag NULLS FIRST, is_nut_free_flag NULLS FIRST, ingredients NULLS FIRST),
       menu_item_id, menu_item_name, item_category, item_subcategory, cost_of_goods_usd, sale_price_usd,
       TIMESTAMP '2023-04-03 00:00:00', TIMESTAMP '9999-12-31 00:00:00', true, TIMESTAMP '2023-04-03 00:00:00'
FROM opened
