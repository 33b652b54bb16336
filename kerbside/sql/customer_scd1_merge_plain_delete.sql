-- dim_customer after the next member snapshot with plain deletes: live members matching no non-NULL snapshot id are deleted.
SELECT * FROM dim_customer_plain_day2
