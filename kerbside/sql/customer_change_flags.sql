-- Per member in both snapshots: the type-1 change by plain comparison, null-safely, and ignored-only change.
WITH a AS (SELECT DISTINCT * EXCLUDE (day, _load_ts, _source_table) FROM stg_customer_days WHERE day = 1 AND customer_id IS NOT NULL),
b AS (SELECT DISTINCT * EXCLUDE (day, _load_ts, _source_table) FROM stg_customer_days WHERE day = 2 AND customer_id IS NOT NULL),
j AS (
  SELECT a.customer_id, coalesce(a.first_name <> b.first_name, false) OR coalesce(a.last_name <> b.last_name, false) OR coalesce(a.city <> b.city, false) OR coalesce(a.country <> b.country, false) OR coalesce(a.postal_code <> b.postal_code, false) OR coalesce(a.preferred_language <> b.preferred_language, false) OR coalesce(a.gender <> b.gender, false) OR coalesce(a.favourite_brand <> b.favourite_brand, false) OR coalesce(a.marital_status <> b.marital_status, false) OR coalesce(a.e_mail <> b.e_mail, false) OR coalesce(a.phone_number <> b.phone_number, false) OR coalesce(a.children_count, -1) <> coalesce(b.children_count, -1) AS changed_as_coded, a.first_name IS DISTINCT FROM b.first_name OR a.last_name IS DISTINCT FROM b.last_name OR a.city IS DISTINCT FROM b.city OR a.country IS DISTINCT FROM b.country OR a.postal_code IS DISTINCT FROM b.postal_code OR a.preferred_language IS DISTINCT FROM b.preferred_language OR a.gender IS DISTINCT FROM b.gender OR a.favourite_brand IS DISTINCT FROM b.favourite_brand OR a.marital_status IS DISTINCT FROM b.marital_status OR a.e_mail IS DISTINCT FROM b.e_mail OR a.phone_number IS DISTINCT FROM b.phone_number OR a.children_count IS DISTINCT FROM b.children_count AS changed_null_safe,
         a.sign_up_date IS DISTINCT FROM b.sign_up_date OR a.birthday_date IS DISTINCT FROM b.birthday_date AS dates_changed
  FROM a JOIN b ON a.customer_id = b.customer_id
)
SELECT customer_id, changed_as_coded, changed_null_safe, NOT changed_null_safe AND dates_changed AS changed_ignored FROM j
