-- The fact after the day-2 upsert: every staged line matched, re-pointed to current versions and stamped.
SELECT order_detail_id, order_id, dim_menu_sk, dim_customer_sk, dim_location_sk, dim_date_sk, quantity,
       line_price, cogs_amount, _dw_load_ts, _dw_update_ts
FROM fact_day2
