-- Per menu item in both snapshots: tracked change by plain inequality, null-safely, and untracked-only change.
WITH a AS (SELECT DISTINCT * EXCLUDE (day, _load_ts, _source_table) FROM stg_menu_days WHERE day = 1),
b AS (SELECT DISTINCT * EXCLUDE (day, _load_ts, _source_table) FROM stg_menu_days WHERE day = 2),
j AS (
  SELECT a.menu_item_id,
         coalesce(a.menu_item_name <> b.menu_item_name, false) OR coalesce(a.item_category <> b.item_category, false)
           OR coalesce(a.item_subcategory <> b.item_subcategory, false)
           OR coalesce(a.cost_of_goods_usd <> b.cost_of_goods_usd, false)
           OR coalesce(a.sale_price_usd <> b.sale_price_usd, false) AS changed_as_coded,
         a.menu_item_name IS DISTINCT FROM b.menu_item_name OR a.item_category IS DISTINCT FROM b.item_category
           OR a.item_subcategory IS DISTINCT FROM b.item_subcategory
           OR a.cost_of_goods_usd IS DISTINCT FROM b.cost_of_goods_usd
           OR a.sale_price_usd IS DISTINCT FROM b.sale_price_usd AS changed_null_safe,
         a.menu_id IS DISTINCT FROM b.menu_id OR a.menu_type_id IS DISTINCT FROM b.menu_type_id
           OR a.menu_type IS DISTINCT FROM b.menu_type OR a.truck_brand_name IS DISTINCT FROM b.truck_brand_name
           OR a.is_dairy_free_flag IS DISTINCT FROM b.is_dairy_free_flag
           OR a.is_gluten_free_flag IS DISTINCT FROM b.is_gluten_free_flag
           OR a.is_healthy_flag IS DISTINCT FROM b.is_healthy_flag
           OR a.is_nut_free_flag IS DISTINCT FROM b.is_nut_free_flag
           OR a.ingredients IS DISTINCT FROM b.ingredients AS other_changed
  FROM a JOIN b ON a.menu_item_id = b.menu_item_id
)
SELECT menu_item_id, changed_as_coded, changed_null_safe, NOT changed_null_safe AND other_changed AS changed_untracked FROM j
