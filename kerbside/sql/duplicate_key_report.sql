-- Natural keys held by two or more raw rows, with the number of differing rows.
WITH k AS (
  SELECT 'franchise' AS table_name, 'franchise_id' AS key_column, franchise_id AS key_value,
         count(*) AS row_count, count(DISTINCT f) AS distinct_rows FROM franchise f WHERE franchise_id IS NOT NULL GROUP BY franchise_id
  UNION ALL SELECT 'locations', 'location_id', location_id, count(*), count(DISTINCT l) FROM locations l WHERE location_id IS NOT NULL GROUP BY location_id
  UNION ALL SELECT 'menu', 'menu_item_id', menu_item_id, count(*), count(DISTINCT m) FROM menu m WHERE menu_item_id IS NOT NULL GROUP BY menu_item_id
  UNION ALL SELECT 'menu_next', 'menu_item_id', menu_item_id, count(*), count(DISTINCT m) FROM menu_next m WHERE menu_item_id IS NOT NULL GROUP BY menu_item_id
  UNION ALL SELECT 'truck', 'truck_id', truck_id, count(*), count(DISTINCT t) FROM truck t WHERE truck_id IS NOT NULL GROUP BY truck_id
  UNION ALL SELECT 'country', 'city_id', city_id, count(*), count(DISTINCT c) FROM country c WHERE city_id IS NOT NULL GROUP BY city_id
  UNION ALL SELECT 'order_header', 'order_id', order_id, count(*), count(DISTINCT h) FROM order_header h WHERE order_id IS NOT NULL GROUP BY order_id
  UNION ALL SELECT 'order_detail', 'order_detail_id', order_detail_id, count(*), count(DISTINCT d) FROM order_detail d WHERE order_detail_id IS NOT NULL GROUP BY order_detail_id
  UNION ALL SELECT 'customer_loyalty', 'customer_id', customer_id, count(*), count(DISTINCT c) FROM customer_loyalty c WHERE customer_id IS NOT NULL GROUP BY customer_id
  UNION ALL SELECT 'customer_loyalty_next', 'customer_id', customer_id, count(*), count(DISTINCT c) FROM customer_loyalty_next c WHERE customer_id IS NOT NULL GROUP BY customer_id
  UNION ALL SELECT 'truck_reviews', 'review_id', review_id, count(*), count(DISTINCT r) FROM truck_reviews r WHERE review_id IS NOT NULL GROUP BY review_id
)
SELECT table_name, key_column, CAST(key_value AS BIGINT) AS key_value, CAST(row_count AS BIGINT) AS row_count,
       CAST(distinct_rows AS BIGINT) AS distinct_rows
FROM k WHERE row_count > 1
