-- The version of each item in force at 2023-04-01 12:00:00 after the day-2 merge.
WITH v AS (
  SELECT *, CASE WHEN valid_from = min(valid_from) OVER (PARTITION BY menu_item_id)
                 THEN TIMESTAMP '0001-01-01 00:00:00' ELSE valid_from END AS eff_from
  FROM dim_menu_day2
)
SELECT menu_item_id, dim_menu_sk, valid_from, menu_item_name, item_category, item_subcategory,
       cost_of_goods_usd, sale_price_usd
FROM v WHERE eff_from <= TIMESTAMP '2023-04-01 12:00:00' AND TIMESTAMP '2023-04-01 12:00:00' < valid_to
