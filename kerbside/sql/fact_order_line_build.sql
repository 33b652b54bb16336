-- fact_order_line after its first load.
SELECT order_detail_id, order_id, dim_menu_sk, dim_customer_sk, dim_location_sk, dim_date_sk, truck_id,
       discount_id, order_channel, line_number, quantity, unit_price, line_price, cogs_amount, discount_amount,
       order_amount, order_tax_amount, order_total, _dw_load_ts, _dw_update_ts
FROM fact_order_line
