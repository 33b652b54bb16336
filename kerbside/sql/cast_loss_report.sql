-- Raw values present but NULL after type repair, for the seven repaired columns.
WITH h AS (
  SELECT r.location_id AS raw_loc, r.served_ts AS raw_served, r.order_tax_amount AS raw_tax,
         r.order_discount_amount AS raw_disc,
         CASE WHEN NOT isnan(r.location_id) THEN CAST(round(r.location_id) AS BIGINT) END AS loc,
         CASE WHEN regexp_full_match(r.served_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(r.served_ts AS TIMESTAMP) END AS served,
         TRY_CAST(trim(r.order_tax_amount, ' ') AS DECIMAL(38,10)) AS tax,
         TRY_CAST(trim(r.order_discount_amount, ' ') AS DECIMAL(38,10)) AS disc
  FROM order_header r
)
SELECT 'order_header' AS table_name, 'location_id' AS column_name,
       count(*) FILTER (WHERE raw_loc IS NOT NULL AND NOT isnan(raw_loc) AND loc IS NULL) AS lost_values FROM h
UNION ALL SELECT 'order_header', 'served_ts',
       count(*) FILTER (WHERE length(trim(raw_served, ' ')) > 0 AND served IS NULL) FROM h
UNION ALL SELECT 'order_header', 'order_tax_amount',
       count(*) FILTER (WHERE length(trim(raw_tax, ' ')) > 0 AND tax IS NULL) FROM h
UNION ALL SELECT 'order_header', 'order_discount_amount',
       count(*) FILTER (WHERE length(trim(raw_disc, ' ')) > 0 AND disc IS NULL) FROM h
UNION ALL SELECT 'order_detail', 'order_item_discount_amount',
       count(*) FILTER (WHERE length(trim(order_item_discount_amount, ' ')) > 0
                        AND TRY_CAST(trim(order_item_discount_amount, ' ') AS DECIMAL(38,10)) IS NULL) FROM order_detail
UNION ALL SELECT 'customer_loyalty', 'children_count',
       count(*) FILTER (WHERE length(trim(children_count, ' ')) > 0
                        AND TRY_CAST(trim(children_count, ' ') AS DECIMAL(38,10)) IS NULL) FROM customer_loyalty
UNION ALL SELECT 'country', 'city_population',
       count(*) FILTER (WHERE length(trim(city_population, ' ')) > 0
                        AND TRY_CAST(trim(city_population, ' ') AS BIGINT) IS NULL) FROM country
