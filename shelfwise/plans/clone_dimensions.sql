-- Row counts of the analytics copies of item, warehouse and calendar.
SELECT 'analytics.item_dim' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM item
UNION ALL SELECT 'analytics.warehouse_dim', CAST(COUNT(*) AS BIGINT) FROM warehouse
UNION ALL SELECT 'analytics.date_dim', CAST(COUNT(*) AS BIGINT) FROM date_dim
