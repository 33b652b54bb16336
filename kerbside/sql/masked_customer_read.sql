-- The customer dimension as the analyst reads it: personal data masked on every row.
SELECT dim_customer_sk, customer_id, '**MASKED**' AS first_name, '**MASKED**' AS last_name, city, country,
       DATE '1900-01-01' AS birthday_date, '**MASKED**' AS e_mail, '**MASKED**' AS phone_number, is_deleted
FROM dim_customer
