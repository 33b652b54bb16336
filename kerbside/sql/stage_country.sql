-- stg_country: the cleaned country and city list.
SELECT * FROM stg_country
