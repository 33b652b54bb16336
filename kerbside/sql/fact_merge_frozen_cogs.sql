-- The fact after a day-2 upsert keeping each line's day-1 menu version and cost (quantities are unchanged).
SELECT d1.order_detail_id, d1.dim_menu_sk, d2.quantity, d1.cogs_amount, d2._dw_update_ts
FROM fact_order_line d1 JOIN fact_day2 d2 ON d1.order_detail_id = d2.order_detail_id
