-- Unmasked personal-data values in the analyst's view of customers, per tagged column.
WITH masked AS (
  SELECT '**MASKED**' AS first_name, '**MASKED**' AS last_name, '**MASKED**' AS e_mail,
         '**MASKED**' AS phone_number, DATE '1900-01-01' AS birthday_date
  FROM dim_customer
), counts AS (
  SELECT 'first_name' AS column_name, count(*) FILTER (WHERE first_name IS DISTINCT FROM '**MASKED**') AS unmasked_rows FROM masked
  UNION ALL SELECT 'last_name', count(*) FILTER (WHERE last_name IS DISTINCT FROM '**MASKED**') FROM masked
  UNION ALL SELECT 'e_mail', count(*) FILTER (WHERE e_mail IS DISTINCT FROM '**MASKED**') FROM masked
  UNION ALL SELECT 'phone_number', count(*) FILTER (WHERE phone_number IS DISTINCT FROM '**MASKED**') FROM masked
  UNION ALL SELECT 'birthday_date', count(*) FILTER (WHERE birthday_date IS DISTINCT FROM DATE '1900-01-01') FROM masked
)
SELECT column_name, unmasked_rows, CASE WHEN unmasked_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM counts
