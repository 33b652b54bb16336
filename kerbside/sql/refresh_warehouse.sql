-- Rows after, inserted and updated per merged table by the day-2 refresh.
SELECT 'dim_menu' AS table_name, count(*) AS rows_after,
       count(*) FILTER (WHERE _dw_load_ts = TIMESTAMP '2023-04-02 00:00:00') AS rows_inserted,
       count(*) FILTER (WHERE _dw_load_ts < TIMESTAMP '2023-04-02 00:00:00' AND _dw_update_ts = TIMESTAMP '2023-04-02 00:00:00') AS rows_updated
FROM dim_menu_day2
UNION ALL
SELECT 'dim_customer', count(*),
       count(*) FILTER (WHERE _dw_load_ts = TIMESTAMP '2023-04-02 00:00:00'),
       count(*) FILTER (WHERE _dw_load_ts < TIMESTAMP '2023-04-02 00:00:00' AND _dw_update_ts = TIMESTAMP '2023-04-02 00:00:00')
FROM dim_customer_day2
UNION ALL
SELECT 'fact_order_line', count(*),
       count(*) FILTER (WHERE _dw_load_ts = TIMESTAMP '2023-04-02 00:00:00'),
       count(*) FILTER (WHERE _dw_load_ts < TIMESTAMP '2023-04-02 00:00:00' AND _dw_update_ts = TIMESTAMP '2023-04-02 00:00:00')
FROM fact_day2
