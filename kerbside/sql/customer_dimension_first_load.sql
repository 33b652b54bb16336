-- dim_customer after its first load: one live row per member.
SELECT * FROM dim_customer
