-- Revenue and margin per month of 2022, in date order.
SELECT year, month_name, month_start_date, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(total_margin) AS DECIMAL(38,2)) AS margin
FROM rpt_monthly_menu_sales WHERE year = 2022
GROUP BY year, month_name, month_start_date
ORDER BY month_start_date
