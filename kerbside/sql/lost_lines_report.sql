-- Distinct staged lines that never reach the report, by first reason.
WITH f AS (
  SELECT f.order_detail_id,
         CASE WHEN m.dim_menu_sk IS NULL THEN 'no_menu_version'
              WHEN d.dim_date_sk IS NULL THEN 'no_date'
              WHEN l.dim_location_sk IS NULL THEN 'no_location' END AS fact_reason
  FROM fact_order_line f
  LEFT JOIN dim_menu m ON f.dim_menu_sk = m.dim_menu_sk
  LEFT JOIN dim_date d ON f.dim_date_sk = d.dim_date_sk
  LEFT JOIN dim_location l ON f.dim_location_sk = l.dim_location_sk
), h AS (
  SELECT order_id, count(*) AS versions FROM header_rows GROUP BY order_id
), tagged AS (
  SELECT li.price,
         CASE WHEN h.order_id IS NULL THEN 'no_header'
              WHEN li.id_versions > 1 THEN 'conflicting_line'
              WHEN h.versions > 1 THEN 'conflicting_header'
              ELSE f.fact_reason END AS reason
  FROM lines li LEFT JOIN h ON li.order_id = h.order_id LEFT JOIN f ON li.order_detail_id = f.order_detail_id
), reasons(reason, pos) AS (
  VALUES ('no_header', 1), ('conflicting_line', 2), ('conflicting_header', 3),
         ('no_menu_version', 4), ('no_date', 5), ('no_location', 6)
)
SELECT r.reason, count(t.reason) AS lines, CAST(coalesce(sum(t.price), 0) AS DECIMAL(38,2)) AS revenue
FROM reasons r LEFT JOIN tagged t ON t.reason = r.reason
GROUP BY r.reason, r.pos ORDER BY r.pos
