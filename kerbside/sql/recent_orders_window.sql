-- Distinct staged orders of the 24 hours before 2023-03-31 12:00, newest first.
SELECT order_id, order_ts, truck_id, order_total FROM header_rows
WHERE order_ts >= TIMESTAMP '2023-03-30 12:00:00' AND order_ts < TIMESTAMP '2023-03-31 12:00:00'
ORDER BY order_ts DESC
