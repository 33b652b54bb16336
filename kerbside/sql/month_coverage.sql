-- Distinct report months per year.
SELECT year, count(DISTINCT month_start_date) AS months FROM rpt_monthly_menu_sales GROUP BY year
