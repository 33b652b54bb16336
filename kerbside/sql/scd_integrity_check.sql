-- Version-history and key checks over the day-2 menu and customer dimensions.
WITH m AS (SELECT * FROM dim_menu_day2), c AS (SELECT * FROM dim_customer_day2),
counts AS (
  SELECT 'menu items without one current version' AS check_name,
         (SELECT count(*) FROM (SELECT menu_item_id FROM m GROUP BY menu_item_id HAVING count(*) FILTER (WHERE is_current) <> 1)) AS violations
  UNION ALL SELECT 'current versions not ending 9999-12-31', (SELECT count(*) FROM m WHERE is_current AND valid_to <> TIMESTAMP '9999-12-31 00:00:00')
  UNION ALL SELECT 'closed versions ending at the sentinel', (SELECT count(*) FROM m WHERE NOT is_current AND valid_to = TIMESTAMP '9999-12-31 00:00:00')
  UNION ALL SELECT 'overlapping menu versions',
         (SELECT count(*) FROM m x JOIN m y ON x.menu_item_id = y.menu_item_id AND x.dim_menu_sk < y.dim_menu_sk
          WHERE x.valid_from < y.valid_to AND y.valid_from < x.valid_to)
  UNION ALL SELECT 'duplicate dim_menu_sk', (SELECT count(*) FROM (SELECT dim_menu_sk FROM m GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'duplicate dim_customer_sk', (SELECT count(*) FROM (SELECT dim_customer_sk FROM c GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'duplicate non-null customer_id',
         (SELECT count(*) FROM (SELECT customer_id FROM c WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'deleted customers', (SELECT count(*) FROM c WHERE is_deleted)
)
SELECT check_name, CAST(violations AS BIGINT) AS violations,
       CASE WHEN check_name = 'deleted customers' THEN 'INFO' WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM counts
