-- The monthly menu sales report.
SELECT year, quarter, month_name, month_start_date, city, country, menu_item_name, item_category,
       item_subcategory, truck_brand_name, total_quantity_sold, total_revenue, total_cogs, total_margin, margin_pct
FROM rpt_monthly_menu_sales
