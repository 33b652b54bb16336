-- Three member snapshots with plain deletes and revival: day 3 reapplies the first snapshot at 2023-04-03.
WITH src AS (
  SELECT DISTINCT * EXCLUDE (day, _load_ts, _source_table) FROM stg_customer_days WHERE day = 1
), j AS (
  SELECT d.dim_customer_sk AS t_sk,
         d.dim_customer_sk IS NOT NULL AND s.customer_id IS NOT NULL AND (coalesce(d.first_name <> s.first_name OR d.last_name <> s.last_name OR d.city <> s.city OR d.country <> s.country OR d.postal_code <> s.postal_code OR d.preferred_language <> s.preferred_language OR d.gender <> s.gender OR d.favourite_brand <> s.favourite_brand OR d.marital_status <> s.marital_status OR d.e_mail <> s.e_mail OR d.phone_number <> s.phone_number OR coalesce(d.children_count, -1) <> coalesce(s.children_count, -1), false) OR d.is_deleted) AS take,
         d.dim_customer_sk IS NOT NULL AND s.customer_id IS NULL AND NOT d.is_deleted AND d.customer_id IS NOT NULL
           AND d.customer_id NOT IN (SELECT customer_id FROM src WHERE customer_id IS NOT NULL) AS gone,
         s.* EXCLUDE (customer_id)
  FROM dim_customer_plain_day2 d FULL JOIN src s ON d.customer_id = s.customer_id
), kept AS (
  SELECT d.dim_customer_sk, d.customer_id,
         CASE WHEN j.take THEN j.first_name ELSE d.first_name END AS first_name,
         CASE WHEN j.take THEN j.last_name ELSE d.last_name END AS last_name,
         CASE WHEN j.take THEN j.city ELSE d.city END AS city,
         CASE WHEN j.take THEN j.country ELSE d.country END AS country,
         CASE WHEN j.take THEN j.postal_code ELSE d.postal_code END AS postal_code,
         CASE WHEN j.take THEN j.preferred_language ELSE d.preferred_language END AS preferred_language,
         CASE WHEN j.take THEN j.gender ELSE d.gender END AS gender,
         CASE WHEN j.take THEN j.favourite_brand ELSE d.favourite_brand END AS favourite_brand,
         CASE WHEN j.take THEN j.marital_status ELSE d.marital_status END AS marital_status,
         CASE WHEN j.take THEN j.children_count ELSE d.children_count END AS children_count,
         CASE WHEN j.take THEN j.sign_up_date ELSE d.sign_up_date END AS sign_up_date,
         CASE WHEN j.take THEN j.birthday_date ELSE d.birthday_date END AS birthday_date,
         CASE WHEN j.take THEN j.e_mail ELSE d.e_mail END AS e_mail,
         CASE WHEN j.take THEN j.phone_number ELSE d.phone_number END AS phone_number,
         CASE WHEN j.take THEN false WHEN j.gone THEN true ELSE d.is_deleted END AS is_deleted,
         d._dw_load_ts,
         CASE WHEN j.take OR j.gone THEN TIMESTAMP '2023-04-03 00:00:00' ELSE d._dw_update_ts END AS _dw_update_ts
  FROM dim_customer_plain_day2 d JOIN j ON j.t_sk = d.dim_customer_sk
), inserted AS (
  SELECT * FROM src
  WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customer_plain_day2 WHERE customer_id IS NOT NULL)
), day3 AS (
  SELECT * FROM kept
  UNION ALL
  SELECT (SELECT max(dim_customer_sk) FROM dim_customer_plain_day2) + row_number() OVER (ORDER BY customer_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, city NULLS FIRST, country NULLS FIRST, postal_code NULLS FIRST, preferred_language NULLS FIRST, gender NULLS FIRST, favourite_brand NULLS FIRST, marital_status NULLS FIRST, children_count NULLS FIRST, sign_up_date NULLS FIRST, birthday_date NULLS FIRST, e_mail NULLS FIRST, phone_number NULLS FIRST),
         customer_id, first_name, last_name, city, country, postal_code, preferred_language, gender, favourite_brand, marital_status, children_count, sign_up_date, birthday_date, e_mail, phone_number, false, TIMESTAMP '2023-04-03 00:00:00', TIMESTAMP '2023-04-03 00:00:00'
  FROM inserted
)
SELECT dim_customer_sk, customer_id, city, country, marital_status, children_count, birthday_date, e_mail,
       is_deleted, _dw_load_ts, _dw_update_ts
FROM day3
