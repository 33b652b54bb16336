-- Rows loaded per staging table: one per raw row.
SELECT 'stg_menu' AS table_name, count(*) AS rows_loaded FROM stg_menu
UNION ALL SELECT 'stg_order_header', count(*) FROM stg_order_header
UNION ALL SELECT 'stg_order_detail', count(*) FROM stg_order_detail
UNION ALL SELECT 'stg_customer_loyalty', count(*) FROM stg_customer_loyalty
UNION ALL SELECT 'stg_country', count(*) FROM stg_country
UNION ALL SELECT 'stg_location', count(*) FROM stg_location
