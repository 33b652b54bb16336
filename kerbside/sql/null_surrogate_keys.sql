-- Fact rows with unresolved surrogate keys.
SELECT count(*) FILTER (WHERE dim_menu_sk IS NULL) AS null_menu_sk,
       count(*) FILTER (WHERE dim_customer_sk IS NULL) AS null_customer_sk,
       count(*) FILTER (WHERE dim_location_sk IS NULL) AS null_location_sk,
       count(*) FILTER (WHERE dim_date_sk IS NULL) AS null_date_sk,
       count(*) AS fact_rows
FROM fact_order_line
