-- dim_menu after the next day's menu, changes to or from NULL included.
-- Tracked columns compare null-safely: NULL against a value is a change.
WITH src AS (
  SELECT DISTINCT * EXCLUDE (day, _load_ts, _source_table) FROM stg_menu_days WHERE day = 2
), j AS (
  SELECT c.dim_menu_sk AS t_sk, s.menu_item_id AS s_id, c.menu_item_id AS t_id,
         (c.menu_item_name IS DISTINCT FROM s.menu_item_name OR c.item_category IS DISTINCT FROM s.item_category
                  OR c.item_subcategory IS DISTINCT FROM s.item_subcategory OR c.cost_of_goods_usd IS DISTINCT FROM s.cost_of_goods_usd
                  OR c.sale_price_usd IS DISTINCT FROM s.sale_price_usd) AND c.menu_item_id IS NOT NULL AND s.menu_item_id IS NOT NULL AS chg
  FROM dim_menu c FULL JOIN src s ON c.menu_item_id = s.menu_item_id
), kept AS (
  SELECT d.dim_menu_sk, d.menu_item_id, d.menu_id, d.menu_type_id, d.menu_type, d.truck_brand_name, d.menu_item_name,
         d.item_category, d.item_subcategory, d.cost_of_goods_usd, d.sale_price_usd, d.is_dairy_free_flag,
         d.is_gluten_free_flag, d.is_healthy_flag, d.is_nut_free_flag, d.ingredients, d.valid_from,
         CASE WHEN j.chg THEN TIMESTAMP '2023-04-02 00:00:00' ELSE d.valid_to END AS valid_to,
         CASE WHEN j.chg THEN false ELSE d.is_current END AS is_current,
         d._dw_load_ts,
         CASE WHEN j.chg THEN TIMESTAMP '2023-04-02 00:00:00' ELSE d._dw_update_ts END AS _dw_update_ts
  FROM dim_menu d JOIN j ON j.t_sk = d.dim_menu_sk
), opened AS (
  SELECT s.* FROM src s JOIN j ON j.s_id = s.menu_item_id WHERE j.t_id IS NULL OR j.chg
)
SELECT * FROM kept
UNION ALL
SELECT (SELECT max(dim_menu_sk) FROM dim_menu)
         + row_number() OVER (ORDER BY menu_item_id NULLS FIRST, menu_id NULLS FIRST, menu_type_id NULLS FIRST,
             menu_type NULLS FIRST, truck_brand_name NULLS FIRST, menu_item_name NULLS FIRST,
             item_category NULLS FIRST, item_subcategory NULLS FIRST, cost_of_goods_usd NULLS FIRST,
             sale_price_usd NULLS FIRST, is_dairy_free_flag NULLS FIRST, is_gluten_free_flag NULLS FIRST,
             is_healthy_flag NULLS FIRST, is_nut_free_flag NULLS FIRST, ingredients NULLS FIRST) AS dim_menu_sk,
       menu_item_id, menu_id, menu_type_id, menu_type, truck_brand_name, menu_item_name, item_category,
       item_subcategory, cost_of_goods_usd, sale_price_usd, is_dairy_free_flag, is_gluten_free_flag,
       is_healthy_flag, is_nut_free_flag, ingredients,
       TIMESTAMP '2023-04-02 00:00:00', TIMESTAMP '9999-12-31 00:00:00', true,
       TIMESTAMP '2023-04-02 00:00:00', TIMESTAMP '2023-04-02 00:00:00'
FROM opened
