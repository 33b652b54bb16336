-- stg_order_header: repaired order headers, one per raw row.
SELECT * FROM stg_order_header
