-- Members with differing rows in the resent snapshot, and the columns in which the rows differ.
WITH resent AS (
  SELECT customer_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name, trim(city, ' ') AS city,
         trim(country, ' ') AS country, trim(postal_code, ' ') AS postal_code,
         trim(preferred_language, ' ') AS preferred_language, trim(gender, ' ') AS gender,
         trim(favourite_brand, ' ') AS favourite_brand, trim(marital_status, ' ') AS marital_status,
         CAST(round(TRY_CAST(trim(children_count, ' ') AS DECIMAL(18,6)), 0) AS BIGINT) AS children_count,
         sign_up_date, birthday_date, trim(e_mail, ' ') AS e_mail, trim(phone_number, ' ') AS phone_number
  FROM customer_loyalty_resent WHERE customer_id IS NOT NULL
),
cells AS (
  SELECT customer_id, r.ord, r.col, r.val
  FROM (SELECT customer_id, unnest([
    {'ord': 1, 'col': 'first_name', 'val': first_name}, {'ord': 2, 'col': 'last_name', 'val': last_name},
    {'ord': 3, 'col': 'city', 'val': city}, {'ord': 4, 'col': 'country', 'val': country},
    {'ord': 5, 'col': 'postal_code', 'val': postal_code},
    {'ord': 6, 'col': 'preferred_language', 'val': preferred_language}, {'ord': 7, 'col': 'gender', 'val': gender},
    {'ord': 8, 'col': 'favourite_brand', 'val': favourite_brand},
    {'ord': 9, 'col': 'marital_status', 'val': marital_status},
    {'ord': 10, 'col': 'children_count', 'val': CAST(children_count AS VARCHAR)},
    {'ord': 11, 'col': 'sign_up_date', 'val': CAST(sign_up_date AS VARCHAR)},
    {'ord': 12, 'col': 'birthday_date', 'val': CAST(birthday_date AS VARCHAR)},
    {'ord': 13, 'col': 'e_mail', 'val': e_mail}, {'ord': 14, 'col': 'phone_number', 'val': phone_number}]) AS r
    FROM resent)
),
differing AS (
  SELECT customer_id, string_agg(col, ',' ORDER BY ord) AS differing_columns
  FROM (SELECT customer_id, ord, col FROM cells GROUP BY ALL
        HAVING count(DISTINCT val) + CAST(bool_or(val IS NULL) AS INT) > 1)
  GROUP BY customer_id
)
SELECT d.customer_id, 'conflicting_member' AS reason, d.differing_columns,
       (SELECT count(*) FROM resent r WHERE r.customer_id = d.customer_id) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM resent) r WHERE r.customer_id = d.customer_id) AS distinct_rows,
       d.customer_id IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL) AS in_dimension
FROM differing d
