-- stg_order_detail: repaired order lines, one per raw row.
SELECT * FROM stg_order_detail
