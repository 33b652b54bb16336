-- stg_location: trimmed selling locations.
SELECT * FROM stg_location
