-- stg_menu: trimmed menu with cent prices and flattened dietary flags.
SELECT * FROM stg_menu
