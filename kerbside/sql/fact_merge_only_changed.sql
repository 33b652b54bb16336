-- The fact after a day-2 upsert that stamps only lines whose business values changed.
SELECT d2.order_detail_id, d2.dim_menu_sk, d2.cogs_amount, d1._dw_load_ts,
       CASE WHEN d1.order_id IS NOT DISTINCT FROM d2.order_id
             AND d1.dim_menu_sk IS NOT DISTINCT FROM d2.dim_menu_sk
             AND d1.dim_customer_sk IS NOT DISTINCT FROM d2.dim_customer_sk
             AND d1.dim_location_sk IS NOT DISTINCT FROM d2.dim_location_sk
             AND d1.dim_date_sk IS NOT DISTINCT FROM d2.dim_date_sk
             AND d1.truck_id IS NOT DISTINCT FROM d2.truck_id
             AND d1.discount_id IS NOT DISTINCT FROM d2.discount_id
             AND d1.order_channel IS NOT DISTINCT FROM d2.order_channel
             AND d1.line_number IS NOT DISTINCT FROM d2.line_number
             AND d1.quantity IS NOT DISTINCT FROM d2.quantity
             AND d1.unit_price IS NOT DISTINCT FROM d2.unit_price
             AND d1.line_price IS NOT DISTINCT FROM d2.line_price
             AND d1.cogs_amount IS NOT DISTINCT FROM d2.cogs_amount
             AND d1.discount_amount IS NOT DISTINCT FROM d2.discount_amount
             AND d1.order_amount IS NOT DISTINCT FROM d2.order_amount
             AND d1.order_tax_amount IS NOT DISTINCT FROM d2.order_tax_amount
             AND d1.order_total IS NOT DISTINCT FROM d2.order_total
            THEN d1._dw_update_ts ELSE d2._dw_update_ts END AS _dw_update_ts
FROM fact_order_line d1 JOIN fact_day2 d2 ON d1.order_detail_id = d2.order_detail_id
