-- Rows and live rows per member id after the next snapshot is merged twice.  The second run
-- changes no matched row and deletes nothing (the snapshot holds a NULL id); its only effect
-- is to insert the snapshot's NULL-id rows again, since a NULL key never matches.
WITH rows AS (
  SELECT customer_id, is_deleted FROM dim_customer_day2
  UNION ALL
  SELECT customer_id, false FROM c2_src WHERE customer_id IS NULL
)
SELECT customer_id, count(*) AS rows, count(*) FILTER (WHERE NOT is_deleted) AS live_rows
FROM rows GROUP BY customer_id
