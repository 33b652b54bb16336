-- Fact lines and revenue per order month after day one; NULL month for undated lines.
SELECT d.month_start_date, count(*) AS fact_lines, CAST(sum(f.line_price) AS DECIMAL(38,2)) AS revenue
FROM fact_order_line f LEFT JOIN dim_date d ON f.dim_date_sk = d.dim_date_sk
GROUP BY d.month_start_date
