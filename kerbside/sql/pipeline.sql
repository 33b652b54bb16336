-- The day-one warehouse in DuckDB SQL over the raw tables, as common table
-- expressions.  Run time 2023-04-01 00:00:00.  Surrogate keys number rows in
-- natural-key order, NULLs first, ties broken by the remaining columns.
stg_country AS (
  SELECT country_id, trim(country, ' ') AS country, trim(iso_currency, ' ') AS iso_currency,
         trim(iso_country, ' ') AS iso_country, city_id, trim(city, ' ') AS city,
         TRY_CAST(trim(city_population, ' ') AS BIGINT) AS city_population,
         TIMESTAMP '2023-04-01 00:00:00' AS _load_ts, 'COUNTRY' AS _source_table
  FROM country
),
stg_location AS (
  SELECT location_id, trim(placekey, ' ') AS placekey, trim(location, ' ') AS location,
         trim(city, ' ') AS city, trim(region, ' ') AS region,
         trim(iso_country_code, ' ') AS iso_country_code, trim(country, ' ') AS country,
         TIMESTAMP '2023-04-01 00:00:00' AS _load_ts, 'LOCATION' AS _source_table
  FROM locations
),
menu_doc AS (
  SELECT *, CASE WHEN json_valid(menu_item_health_metrics_obj) THEN menu_item_health_metrics_obj::JSON END AS doc
  FROM (SELECT 1 AS day, * FROM menu UNION ALL SELECT 2 AS day, * FROM menu_next)
),
stg_menu_days AS (
  SELECT day, menu_id, menu_type_id, trim(menu_type, ' ') AS menu_type, trim(truck_brand_name, ' ') AS truck_brand_name,
         menu_item_id, trim(menu_item_name, ' ') AS menu_item_name, trim(item_category, ' ') AS item_category,
         trim(item_subcategory, ' ') AS item_subcategory,
         CAST(round(cost_of_goods_usd, 2) AS DECIMAL(10,2)) AS cost_of_goods_usd,
         CAST(round(sale_price_usd, 2) AS DECIMAL(10,2)) AS sale_price_usd,
         coalesce(json_extract_string(doc, '$.menu_item_health_metrics[0].is_dairy_free_flag') = 'Y', false) AS is_dairy_free_flag,
         coalesce(json_extract_string(doc, '$.menu_item_health_metrics[0].is_gluten_free_flag') = 'Y', false) AS is_gluten_free_flag,
         coalesce(json_extract_string(doc, '$.menu_item_health_metrics[0].is_healthy_flag') = 'Y', false) AS is_healthy_flag,
         coalesce(json_extract_string(doc, '$.menu_item_health_metrics[0].is_nut_free_flag') = 'Y', false) AS is_nut_free_flag,
         CASE WHEN json_type(doc, '$.menu_item_health_metrics[0].ingredients') = 'ARRAY'
              THEN coalesce(array_to_string(json_extract_string(doc, '$.menu_item_health_metrics[0].ingredients[*]'), ', '), '')
         END AS ingredients,
         TIMESTAMP '2023-04-01 00:00:00' + (day - 1) * INTERVAL 1 DAY AS _load_ts, 'MENU' AS _source_table
  FROM menu_doc
),
stg_menu AS (
  SELECT * EXCLUDE (day) FROM stg_menu_days WHERE day = 1
),
stg_order_header AS (
  SELECT order_id, truck_id,
         CASE WHEN NOT isnan(location_id) THEN CAST(round(location_id) AS BIGINT) END AS location_id,
         customer_id, trim(discount_id, ' ') AS discount_id, shift_id, shift_start_time, shift_end_time,
         trim(order_channel, ' ') AS order_channel, CAST(order_ts AS TIMESTAMP) AS order_ts,
         CASE WHEN regexp_full_match(served_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(served_ts AS TIMESTAMP) END AS served_ts,
         trim(order_currency, ' ') AS order_currency,
         CAST(round(order_amount, 2) AS DECIMAL(10,2)) AS order_amount,
         CAST(round(TRY_CAST(trim(order_tax_amount, ' ') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS order_tax_amount,
         CAST(round(TRY_CAST(trim(order_discount_amount, ' ') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS order_discount_amount,
         CAST(round(order_total, 2) AS DECIMAL(10,2)) AS order_total,
         TIMESTAMP '2023-04-01 00:00:00' AS _load_ts, 'ORDER_HEADER' AS _source_table
  FROM order_header
),
stg_order_detail AS (
  SELECT order_detail_id, order_id, menu_item_id, trim(discount_id, ' ') AS discount_id, line_number, quantity,
         CAST(round(unit_price, 2) AS DECIMAL(10,2)) AS unit_price,
         CAST(round(price, 2) AS DECIMAL(10,2)) AS price,
         CAST(round(TRY_CAST(trim(order_item_discount_amount, ' ') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS order_item_discount_amount,
         TIMESTAMP '2023-04-01 00:00:00' AS _load_ts, 'ORDER_DETAIL' AS _source_table
  FROM order_detail
),
stg_customer_days AS (
  SELECT day, customer_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
         trim(city, ' ') AS city, trim(country, ' ') AS country, trim(postal_code, ' ') AS postal_code,
         trim(preferred_language, ' ') AS preferred_language, trim(gender, ' ') AS gender,
         trim(favourite_brand, ' ') AS favourite_brand, trim(marital_status, ' ') AS marital_status,
         CAST(round(TRY_CAST(trim(children_count, ' ') AS DECIMAL(38,10)), 0) AS BIGINT) AS children_count,
         sign_up_date, birthday_date, trim(e_mail, ' ') AS e_mail, trim(phone_number, ' ') AS phone_number,
         TIMESTAMP '2023-04-01 00:00:00' + (day - 1) * INTERVAL 1 DAY AS _load_ts, 'CUSTOMER_LOYALTY' AS _source_table
  FROM (SELECT 1 AS day, * FROM customer_loyalty UNION ALL SELECT 2 AS day, * FROM customer_loyalty_next)
),
stg_customer_loyalty AS (
  SELECT * EXCLUDE (day) FROM stg_customer_days WHERE day = 1
),
dim_date AS (
  SELECT CAST(date_diff('day', DATE '2019-01-01', d) + 1 AS BIGINT) AS dim_date_sk, CAST(d AS DATE) AS date,
         CAST(year(d) AS BIGINT) AS year, 'Q' || CAST(quarter(d) AS VARCHAR) AS quarter,
         monthname(d) AS month_name, CAST(date_trunc('month', d) AS DATE) AS month_start_date
  FROM range(DATE '2019-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
),
country_cities AS (
  SELECT DISTINCT city, country, iso_currency, city_population FROM stg_country
),
dim_location AS (
  SELECT CAST(row_number() OVER (ORDER BY l.location_id NULLS FIRST, l.placekey NULLS FIRST, l.location NULLS FIRST,
             l.city NULLS FIRST, l.region NULLS FIRST, l.iso_country_code NULLS FIRST, l.country NULLS FIRST,
             c.iso_currency NULLS FIRST, c.city_population NULLS FIRST) AS BIGINT) AS dim_location_sk,
         l.location_id, l.placekey, l.location, l.city, l.region, l.iso_country_code, l.country,
         c.iso_currency, c.city_population,
         TIMESTAMP '2023-04-01 00:00:00' AS _dw_load_ts, TIMESTAMP '2023-04-01 00:00:00' AS _dw_update_ts
  FROM stg_location l LEFT JOIN country_cities c ON l.city = c.city AND l.country = c.country
),
menu_rows AS (
  SELECT DISTINCT menu_id, menu_type_id, menu_type, truck_brand_name, menu_item_id, menu_item_name, item_category,
         item_subcategory, cost_of_goods_usd, sale_price_usd, is_dairy_free_flag, is_gluten_free_flag,
         is_healthy_flag, is_nut_free_flag, ingredients
  FROM stg_menu
),
dim_menu AS (
  SELECT CAST(row_number() OVER (ORDER BY menu_item_id NULLS FIRST, menu_id NULLS FIRST, menu_type_id NULLS FIRST,
             menu_type NULLS FIRST, truck_brand_name NULLS FIRST, menu_item_name NULLS FIRST,
             item_category NULLS FIRST, item_subcategory NULLS FIRST, cost_of_goods_usd NULLS FIRST,
             sale_price_usd NULLS FIRST, is_dairy_free_flag NULLS FIRST, is_gluten_free_flag NULLS FIRST,
             is_healthy_flag NULLS FIRST, is_nut_free_flag NULLS FIRST, ingredients NULLS FIRST) AS BIGINT) AS dim_menu_sk,
         menu_item_id, menu_id, menu_type_id, menu_type, truck_brand_name, menu_item_name, item_category,
         item_subcategory, cost_of_goods_usd, sale_price_usd, is_dairy_free_flag, is_gluten_free_flag,
         is_healthy_flag, is_nut_free_flag, ingredients,
         TIMESTAMP '2023-04-01 00:00:00' AS valid_from, TIMESTAMP '9999-12-31 00:00:00' AS valid_to, true AS is_current,
         TIMESTAMP '2023-04-01 00:00:00' AS _dw_load_ts, TIMESTAMP '2023-04-01 00:00:00' AS _dw_update_ts
  FROM menu_rows
),
customer_rows AS (
  SELECT DISTINCT customer_id, first_name, last_name, city, country, postal_code, preferred_language, gender,
         favourite_brand, marital_status, children_count, sign_up_date, birthday_date, e_mail, phone_number
  FROM stg_customer_loyalty
),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST,
             city NULLS FIRST, country NULLS FIRST, postal_code NULLS FIRST, preferred_language NULLS FIRST,
             gender NULLS FIRST, favourite_brand NULLS FIRST, marital_status NULLS FIRST, children_count NULLS FIRST,
             sign_up_date NULLS FIRST, birthday_date NULLS FIRST, e_mail NULLS FIRST, phone_number NULLS FIRST)
         AS BIGINT) AS dim_customer_sk,
         *, false AS is_deleted,
         TIMESTAMP '2023-04-01 00:00:00' AS _dw_load_ts, TIMESTAMP '2023-04-01 00:00:00' AS _dw_update_ts
  FROM customer_rows
),
line_rows AS (
  SELECT order_detail_id, order_id, menu_item_id, discount_id, line_number, quantity, unit_price, price,
         order_item_discount_amount, count(*) AS reps
  FROM stg_order_detail
  GROUP BY ALL
),
lines AS (
  SELECT *, sum(reps) OVER (PARTITION BY order_detail_id) AS id_rows,
         count(*) OVER (PARTITION BY order_detail_id) AS id_versions
  FROM line_rows
),
header_rows AS (
  SELECT DISTINCT order_id, truck_id, location_id, customer_id, discount_id, shift_id, shift_start_time,
         shift_end_time, order_channel, order_ts, served_ts, order_currency, order_amount, order_tax_amount,
         order_discount_amount, order_total
  FROM stg_order_header
),
headers AS (
  SELECT *, count(*) OVER (PARTITION BY order_id) AS h_versions FROM header_rows
),
classified AS (
  SELECT l.*, h.order_id AS h_order_id, h.h_versions, h.truck_id, h.location_id, h.customer_id, h.order_channel,
         h.order_ts, h.order_amount, h.order_tax_amount, h.order_total,
         CASE WHEN h.order_id IS NULL THEN 'no_header'
              WHEN l.id_versions > 1 THEN 'conflicting_line'
              WHEN h.h_versions > 1 THEN 'conflicting_header' END AS reason
  FROM lines l LEFT JOIN headers h ON l.order_id = h.order_id
),
line_quarantine AS (
  SELECT order_detail_id, min(order_id) AS order_id,
         CASE min(CASE reason WHEN 'no_header' THEN 0 WHEN 'conflicting_line' THEN 1 ELSE 2 END)
              WHEN 0 THEN 'no_header' WHEN 1 THEN 'conflicting_line' ELSE 'conflicting_header' END AS reason,
         CAST(max(id_rows) AS BIGINT) AS row_count
  FROM classified WHERE reason IS NOT NULL
  GROUP BY order_detail_id
),
fact_order_line AS (
  SELECT c.order_detail_id, c.order_id, m.dim_menu_sk, dc.dim_customer_sk, dl.dim_location_sk, dd.dim_date_sk,
         c.truck_id, c.discount_id, c.order_channel, c.line_number, c.quantity, c.unit_price,
         c.price AS line_price, CAST(round(m.cost_of_goods_usd * c.quantity, 2) AS DECIMAL(10,2)) AS cogs_amount,
         c.order_item_discount_amount AS discount_amount, c.order_amount, c.order_tax_amount, c.order_total,
         TIMESTAMP '2023-04-01 00:00:00' AS _dw_load_ts, TIMESTAMP '2023-04-01 00:00:00' AS _dw_update_ts,
         c.order_ts
  FROM classified c
  LEFT JOIN dim_menu m ON c.menu_item_id = m.menu_item_id AND m.is_current
  LEFT JOIN dim_customer dc ON c.customer_id = dc.customer_id AND NOT dc.is_deleted
  LEFT JOIN dim_location dl ON c.location_id = dl.location_id
  LEFT JOIN dim_date dd ON CAST(c.order_ts AS DATE) = dd.date
  WHERE c.reason IS NULL
),
report_sums AS (
  SELECT d.year, d.quarter, d.month_name, d.month_start_date, l.city, l.country, m.menu_item_name,
         m.item_category, m.item_subcategory, m.truck_brand_name,
         CAST(sum(f.quantity) AS BIGINT) AS total_quantity_sold,
         CAST(sum(f.line_price) AS DECIMAL(38,2)) AS total_revenue,
         CAST(sum(f.cogs_amount) AS DECIMAL(38,2)) AS total_cogs
  FROM fact_order_line f
  JOIN dim_menu m ON f.dim_menu_sk = m.dim_menu_sk
  JOIN dim_date d ON f.dim_date_sk = d.dim_date_sk
  JOIN dim_location l ON f.dim_location_sk = l.dim_location_sk
  GROUP BY ALL
),
rpt_monthly_menu_sales AS (
  SELECT *, CAST(total_revenue - total_cogs AS DECIMAL(38,2)) AS total_margin,
         CASE WHEN total_revenue <> 0 AND total_cogs IS NOT NULL THEN
           CAST(CAST(
             CASE WHEN sign(total_revenue - total_cogs) * sign(total_revenue) < 0 THEN -1 ELSE 1 END
             * ((abs(CAST((total_revenue - total_cogs) * 100 AS HUGEINT)) * 20000 + abs(CAST(total_revenue * 100 AS HUGEINT)))
                // (2 * abs(CAST(total_revenue * 100 AS HUGEINT))))
           AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))
         END AS margin_pct
  FROM report_sums
),
m2_src AS (
  SELECT DISTINCT * EXCLUDE (day, _load_ts, _source_table) FROM stg_menu_days WHERE day = 2
), m2_j AS (
  SELECT c.dim_menu_sk AS t_sk, s.menu_item_id AS s_id, c.menu_item_id AS t_id,
         coalesce(c.menu_item_name <> s.menu_item_name OR c.item_category <> s.item_category
                  OR c.item_subcategory <> s.item_subcategory OR c.cost_of_goods_usd <> s.cost_of_goods_usd
                  OR c.sale_price_usd <> s.sale_price_usd, false) AS chg
  FROM dim_menu c FULL JOIN m2_src s ON c.menu_item_id = s.menu_item_id
), m2_kept AS (
  SELECT d.dim_menu_sk, d.menu_item_id, d.menu_id, d.menu_type_id, d.menu_type, d.truck_brand_name, d.menu_item_name,
         d.item_category, d.item_subcategory, d.cost_of_goods_usd, d.sale_price_usd, d.is_dairy_free_flag,
         d.is_gluten_free_flag, d.is_healthy_flag, d.is_nut_free_flag, d.ingredients, d.valid_from,
         CASE WHEN m2_j.chg THEN TIMESTAMP '2023-04-02 00:00:00' ELSE d.valid_to END AS valid_to,
         CASE WHEN m2_j.chg THEN false ELSE d.is_current END AS is_current,
         d._dw_load_ts,
         CASE WHEN m2_j.chg THEN TIMESTAMP '2023-04-02 00:00:00' ELSE d._dw_update_ts END AS _dw_update_ts
  FROM dim_menu d JOIN m2_j ON m2_j.t_sk = d.dim_menu_sk
), m2_opened AS (
  SELECT s.* FROM m2_src s JOIN m2_j ON m2_j.s_id = s.menu_item_id WHERE m2_j.t_id IS NULL OR m2_j.chg
),
dim_menu_day2 AS (
SELECT * FROM m2_kept
UNION ALL
SELECT (SELECT max(dim_menu_sk) FROM dim_menu)
         + row_number() OVER (ORDER BY menu_item_id NULLS FIRST, menu_id NULLS FIRST, menu_type_id NULLS FIRST,
             menu_type NULLS FIRST, truck_brand_name NULLS FIRST, menu_item_name NULLS FIRST,
             item_category NULLS FIRST, item_subcategory NULLS FIRST, cost_of_goods_usd NULLS FIRST,
             sale_price_usd NULLS FIRST, is_dairy_free_flag NULLS FIRST, is_gluten_free_flag NULLS FIRST,
             is_healthy_flag NULLS FIRST, is_nut_free_flag NULLS FIRST, ingredients NULLS FIRST) AS dim_menu_sk,
       menu_item_id, menu_id, menu_type_id, menu_type, truck_brand_name, menu_item_name, item_category,
       item_subcategory, cost_of_goods_usd, sale_price_usd, is_dairy_free_flag, is_gluten_free_flag,
       is_healthy_flag, is_nut_free_flag, ingredients,
       TIMESTAMP '2023-04-02 00:00:00', TIMESTAMP '9999-12-31 00:00:00', true,
       TIMESTAMP '2023-04-02 00:00:00', TIMESTAMP '2023-04-02 00:00:00'
FROM m2_opened
),
c2_src AS (
  SELECT DISTINCT * EXCLUDE (day, _load_ts, _source_table) FROM stg_customer_days WHERE day = 2
), c2_j AS (
  SELECT d.dim_customer_sk AS t_sk, s.customer_id AS s_id, d.customer_id AS t_id,
         d.dim_customer_sk IS NOT NULL AND s.customer_id IS NOT NULL AND coalesce(d.first_name <> s.first_name OR d.last_name <> s.last_name OR d.city <> s.city OR d.country <> s.country OR d.postal_code <> s.postal_code OR d.preferred_language <> s.preferred_language OR d.gender <> s.gender OR d.favourite_brand <> s.favourite_brand OR d.marital_status <> s.marital_status OR d.e_mail <> s.e_mail OR d.phone_number <> s.phone_number OR coalesce(d.children_count, -1) <> coalesce(s.children_count, -1), false) AS chg,
         d.dim_customer_sk IS NOT NULL AND s.customer_id IS NULL AND NOT d.is_deleted AND coalesce(d.customer_id NOT IN (SELECT customer_id FROM c2_src), false) AS gone,
         s.* EXCLUDE (customer_id)
  FROM dim_customer d FULL JOIN c2_src s ON d.customer_id = s.customer_id
), c2_kept AS (
  SELECT d.dim_customer_sk, d.customer_id,
         CASE WHEN c2_j.chg THEN c2_j.first_name ELSE d.first_name END AS first_name,
         CASE WHEN c2_j.chg THEN c2_j.last_name ELSE d.last_name END AS last_name,
         CASE WHEN c2_j.chg THEN c2_j.city ELSE d.city END AS city,
         CASE WHEN c2_j.chg THEN c2_j.country ELSE d.country END AS country,
         CASE WHEN c2_j.chg THEN c2_j.postal_code ELSE d.postal_code END AS postal_code,
         CASE WHEN c2_j.chg THEN c2_j.preferred_language ELSE d.preferred_language END AS preferred_language,
         CASE WHEN c2_j.chg THEN c2_j.gender ELSE d.gender END AS gender,
         CASE WHEN c2_j.chg THEN c2_j.favourite_brand ELSE d.favourite_brand END AS favourite_brand,
         CASE WHEN c2_j.chg THEN c2_j.marital_status ELSE d.marital_status END AS marital_status,
         CASE WHEN c2_j.chg THEN c2_j.children_count ELSE d.children_count END AS children_count,
         CASE WHEN c2_j.chg THEN c2_j.sign_up_date ELSE d.sign_up_date END AS sign_up_date,
         CASE WHEN c2_j.chg THEN c2_j.birthday_date ELSE d.birthday_date END AS birthday_date,
         CASE WHEN c2_j.chg THEN c2_j.e_mail ELSE d.e_mail END AS e_mail,
         CASE WHEN c2_j.chg THEN c2_j.phone_number ELSE d.phone_number END AS phone_number,
         CASE WHEN c2_j.chg THEN false WHEN c2_j.gone THEN true ELSE d.is_deleted END AS is_deleted,
         d._dw_load_ts,
         CASE WHEN c2_j.chg OR c2_j.gone THEN TIMESTAMP '2023-04-02 00:00:00' ELSE d._dw_update_ts END AS _dw_update_ts
  FROM dim_customer d JOIN c2_j ON c2_j.t_sk = d.dim_customer_sk
), c2_inserted AS (
  SELECT * FROM c2_src WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
),
dim_customer_day2 AS (
SELECT * FROM c2_kept
UNION ALL
SELECT (SELECT max(dim_customer_sk) FROM dim_customer) + row_number() OVER (ORDER BY customer_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, city NULLS FIRST, country NULLS FIRST, postal_code NULLS FIRST, preferred_language NULLS FIRST, gender NULLS FIRST, favourite_brand NULLS FIRST, marital_status NULLS FIRST, children_count NULLS FIRST, sign_up_date NULLS FIRST, birthday_date NULLS FIRST, e_mail NULLS FIRST, phone_number NULLS FIRST) AS dim_customer_sk,
       customer_id, first_name, last_name, city, country, postal_code, preferred_language, gender, favourite_brand, marital_status, children_count, sign_up_date, birthday_date, e_mail, phone_number, false AS is_deleted,
       TIMESTAMP '2023-04-02 00:00:00' AS _dw_load_ts, TIMESTAMP '2023-04-02 00:00:00' AS _dw_update_ts
FROM c2_inserted
),
fact_day2 AS (
  SELECT c.order_detail_id, c.order_id, m.dim_menu_sk, dc.dim_customer_sk, dl.dim_location_sk, dd.dim_date_sk,
         c.truck_id, c.discount_id, c.order_channel, c.line_number, c.quantity, c.unit_price,
         c.price AS line_price, CAST(round(m.cost_of_goods_usd * c.quantity, 2) AS DECIMAL(10,2)) AS cogs_amount,
         c.order_item_discount_amount AS discount_amount, c.order_amount, c.order_tax_amount, c.order_total,
         TIMESTAMP '2023-04-01 00:00:00' AS _dw_load_ts, TIMESTAMP '2023-04-02 00:00:00' AS _dw_update_ts
  FROM classified c
  LEFT JOIN dim_menu_day2 m ON c.menu_item_id = m.menu_item_id AND m.is_current
  LEFT JOIN dim_customer_day2 dc ON c.customer_id = dc.customer_id AND NOT dc.is_deleted
  LEFT JOIN dim_location dl ON c.location_id = dl.location_id
  LEFT JOIN dim_date dd ON CAST(c.order_ts AS DATE) = dd.date
  WHERE c.reason IS NULL
),
p2_src AS (
  SELECT DISTINCT * EXCLUDE (day, _load_ts, _source_table) FROM stg_customer_days WHERE day = 2
), p2_j AS (
  SELECT d.dim_customer_sk AS t_sk, s.customer_id AS s_id, d.customer_id AS t_id,
         d.dim_customer_sk IS NOT NULL AND s.customer_id IS NOT NULL AND coalesce(d.first_name <> s.first_name OR d.last_name <> s.last_name OR d.city <> s.city OR d.country <> s.country OR d.postal_code <> s.postal_code OR d.preferred_language <> s.preferred_language OR d.gender <> s.gender OR d.favourite_brand <> s.favourite_brand OR d.marital_status <> s.marital_status OR d.e_mail <> s.e_mail OR d.phone_number <> s.phone_number OR coalesce(d.children_count, -1) <> coalesce(s.children_count, -1), false) AS chg,
         d.dim_customer_sk IS NOT NULL AND s.customer_id IS NULL AND NOT d.is_deleted AND d.customer_id IS NOT NULL AND d.customer_id NOT IN (SELECT customer_id FROM p2_src WHERE customer_id IS NOT NULL) AS gone,
         s.* EXCLUDE (customer_id)
  FROM dim_customer d FULL JOIN p2_src s ON d.customer_id = s.customer_id
), p2_kept AS (
  SELECT d.dim_customer_sk, d.customer_id,
         CASE WHEN p2_j.chg THEN p2_j.first_name ELSE d.first_name END AS first_name,
         CASE WHEN p2_j.chg THEN p2_j.last_name ELSE d.last_name END AS last_name,
         CASE WHEN p2_j.chg THEN p2_j.city ELSE d.city END AS city,
         CASE WHEN p2_j.chg THEN p2_j.country ELSE d.country END AS country,
         CASE WHEN p2_j.chg THEN p2_j.postal_code ELSE d.postal_code END AS postal_code,
         CASE WHEN p2_j.chg THEN p2_j.preferred_language ELSE d.preferred_language END AS preferred_language,
         CASE WHEN p2_j.chg THEN p2_j.gender ELSE d.gender END AS gender,
         CASE WHEN p2_j.chg THEN p2_j.favourite_brand ELSE d.favourite_brand END AS favourite_brand,
         CASE WHEN p2_j.chg THEN p2_j.marital_status ELSE d.marital_status END AS marital_status,
         CASE WHEN p2_j.chg THEN p2_j.children_count ELSE d.children_count END AS children_count,
         CASE WHEN p2_j.chg THEN p2_j.sign_up_date ELSE d.sign_up_date END AS sign_up_date,
         CASE WHEN p2_j.chg THEN p2_j.birthday_date ELSE d.birthday_date END AS birthday_date,
         CASE WHEN p2_j.chg THEN p2_j.e_mail ELSE d.e_mail END AS e_mail,
         CASE WHEN p2_j.chg THEN p2_j.phone_number ELSE d.phone_number END AS phone_number,
         CASE WHEN p2_j.chg THEN false WHEN p2_j.gone THEN true ELSE d.is_deleted END AS is_deleted,
         d._dw_load_ts,
         CASE WHEN p2_j.chg OR p2_j.gone THEN TIMESTAMP '2023-04-02 00:00:00' ELSE d._dw_update_ts END AS _dw_update_ts
  FROM dim_customer d JOIN p2_j ON p2_j.t_sk = d.dim_customer_sk
), p2_inserted AS (
  SELECT * FROM p2_src WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
),
dim_customer_plain_day2 AS (
SELECT * FROM p2_kept
UNION ALL
SELECT (SELECT max(dim_customer_sk) FROM dim_customer) + row_number() OVER (ORDER BY customer_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, city NULLS FIRST, country NULLS FIRST, postal_code NULLS FIRST, preferred_language NULLS FIRST, gender NULLS FIRST, favourite_brand NULLS FIRST, marital_status NULLS FIRST, children_count NULLS FIRST, sign_up_date NULLS FIRST, birthday_date NULLS FIRST, e_mail NULLS FIRST, phone_number NULLS FIRST) AS dim_customer_sk,
       customer_id, first_name, last_name, city, country, postal_code, preferred_language, gender, favourite_brand, marital_status, children_count, sign_up_date, birthday_date, e_mail, phone_number, false AS is_deleted,
       TIMESTAMP '2023-04-02 00:00:00' AS _dw_load_ts, TIMESTAMP '2023-04-02 00:00:00' AS _dw_update_ts
FROM p2_inserted
)
