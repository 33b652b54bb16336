-- Staging tables against raw tables, and the fact against the lines it should hold.
WITH c AS (
  SELECT 'stg_menu' AS check_name, (SELECT count(*) FROM menu) AS expected, (SELECT count(*) FROM stg_menu) AS actual
  UNION ALL SELECT 'stg_order_header', (SELECT count(*) FROM order_header), (SELECT count(*) FROM stg_order_header)
  UNION ALL SELECT 'stg_order_detail', (SELECT count(*) FROM order_detail), (SELECT count(*) FROM stg_order_detail)
  UNION ALL SELECT 'stg_customer_loyalty', (SELECT count(*) FROM customer_loyalty), (SELECT count(*) FROM stg_customer_loyalty)
  UNION ALL SELECT 'stg_country', (SELECT count(*) FROM country), (SELECT count(*) FROM stg_country)
  UNION ALL SELECT 'stg_location', (SELECT count(*) FROM locations), (SELECT count(*) FROM stg_location)
  UNION ALL SELECT 'fact_order_line',
    (SELECT count(DISTINCT d.order_detail_id) FROM stg_order_detail d
     WHERE d.order_id IN (SELECT order_id FROM stg_order_header)
       AND d.order_detail_id NOT IN (SELECT order_detail_id FROM line_quarantine)),
    (SELECT count(*) FROM fact_order_line)
)
SELECT check_name, CAST(expected AS BIGINT) AS expected, CAST(actual AS BIGINT) AS actual,
       CASE WHEN expected = actual THEN 'PASS' ELSE 'FAIL' END AS status
FROM c
