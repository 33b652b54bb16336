-- Row counts of the tables a day-one load writes.
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'dim_menu', count(*) FROM dim_menu
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'fact_order_line', count(*) FROM fact_order_line
UNION ALL SELECT 'line_quarantine', count(*) FROM line_quarantine
