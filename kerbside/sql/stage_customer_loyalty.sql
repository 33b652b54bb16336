-- stg_customer_loyalty: trimmed loyalty members with integer children counts.
SELECT * FROM stg_customer_loyalty
