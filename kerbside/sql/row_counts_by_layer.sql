-- Row counts of every raw, staging and warehouse table after the day-one load.
SELECT 'raw' AS layer, 'menu' AS table_name, count(*) AS row_count FROM menu
UNION ALL SELECT 'raw', 'order_header', count(*) FROM order_header
UNION ALL SELECT 'raw', 'order_detail', count(*) FROM order_detail
UNION ALL SELECT 'raw', 'customer_loyalty', count(*) FROM customer_loyalty
UNION ALL SELECT 'raw', 'country', count(*) FROM country
UNION ALL SELECT 'raw', 'locations', count(*) FROM locations
UNION ALL SELECT 'raw', 'truck', count(*) FROM truck
UNION ALL SELECT 'raw', 'franchise', count(*) FROM franchise
UNION ALL SELECT 'raw', 'truck_reviews', count(*) FROM truck_reviews
UNION ALL SELECT 'staging', 'stg_menu', count(*) FROM stg_menu
UNION ALL SELECT 'staging', 'stg_order_header', count(*) FROM stg_order_header
UNION ALL SELECT 'staging', 'stg_order_detail', count(*) FROM stg_order_detail
UNION ALL SELECT 'staging', 'stg_customer_loyalty', count(*) FROM stg_customer_loyalty
UNION ALL SELECT 'staging', 'stg_country', count(*) FROM stg_country
UNION ALL SELECT 'staging', 'stg_location', count(*) FROM stg_location
UNION ALL SELECT 'warehouse', 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'warehouse', 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'warehouse', 'dim_menu', count(*) FROM dim_menu
UNION ALL SELECT 'warehouse', 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'warehouse', 'fact_order_line', count(*) FROM fact_order_line
