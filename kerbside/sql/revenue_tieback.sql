-- Revenue at staging, fact and report.
SELECT 'STAGING' AS source, CAST(sum(price) AS DECIMAL(38,2)) AS total_revenue FROM stg_order_detail
UNION ALL SELECT 'FACT_TABLE', CAST(sum(line_price) AS DECIMAL(38,2)) FROM fact_order_line
UNION ALL SELECT 'REPORTING_VIEW', CAST(sum(total_revenue) AS DECIMAL(38,2)) FROM rpt_monthly_menu_sales
