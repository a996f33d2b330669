-- References between the raw tables: rows, NULL keys, and keys that their target lacks.
WITH fields AS (
    SELECT len(parts) AS n, trim(parts[1]) AS f1, trim(parts[2]) AS f2, trim(parts[3]) AS f3, trim(parts[4]) AS f4
    FROM (SELECT string_split(regexp_replace(line, '\r\z', ''), ',') AS parts FROM inventory_drops)
),
stock AS (
    SELECT d AS day_sk, i AS item_sk, w AS warehouse_sk, q AS quantity
    FROM (
        SELECT n, f4,
               CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS d,
               CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS i,
               CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS BIGINT) END AS w,
               CASE WHEN regexp_full_match(f4, '[+-]?[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END AS q
        FROM fields
    )
    WHERE n = 4 AND d IS NOT NULL AND i IS NOT NULL AND w IS NOT NULL AND (f4 = '' OR q IS NOT NULL)
)
SELECT 'cs_sold_date_sk' AS source_column, COUNT(*) AS rows, COUNT(*) - COUNT(cs_sold_date_sk) AS nulls,
       COUNT(*) FILTER (WHERE cs_sold_date_sk IS NOT NULL AND NOT found) AS dangling_rows,
       COUNT(DISTINCT cs_sold_date_sk) FILTER (WHERE NOT found) AS dangling_keys
FROM (SELECT cs_sold_date_sk, cs_sold_date_sk IN (SELECT d_date_sk FROM date_dim WHERE d_date_sk IS NOT NULL) AS found FROM catalog_sales)
UNION ALL
SELECT 'ws_sold_date_sk' AS source_column, COUNT(*) AS rows, COUNT(*) - COUNT(ws_sold_date_sk) AS nulls,
       COUNT(*) FILTER (WHERE ws_sold_date_sk IS NOT NULL AND NOT found) AS dangling_rows,
       COUNT(DISTINCT ws_sold_date_sk) FILTER (WHERE NOT found) AS dangling_keys
FROM (SELECT ws_sold_date_sk, ws_sold_date_sk IN (SELECT d_date_sk FROM date_dim WHERE d_date_sk IS NOT NULL) AS found FROM web_sales)
UNION ALL
SELECT 'c_first_sales_date_sk' AS source_column, COUNT(*) AS rows, COUNT(*) - COUNT(c_first_sales_date_sk) AS nulls,
       COUNT(*) FILTER (WHERE c_first_sales_date_sk IS NOT NULL AND NOT found) AS dangling_rows,
       COUNT(DISTINCT c_first_sales_date_sk) FILTER (WHERE NOT found) AS dangling_keys
FROM (SELECT c_first_sales_date_sk, c_first_sales_date_sk IN (SELECT d_date_sk FROM date_dim WHERE d_date_sk IS NOT NULL) AS found FROM customer_extract)
UNION ALL
SELECT 'c_first_shipto_date_sk' AS source_column, COUNT(*) AS rows, COUNT(*) - COUNT(c_first_shipto_date_sk) AS nulls,
       COUNT(*) FILTER (WHERE c_first_shipto_date_sk IS NOT NULL AND NOT found) AS dangling_rows,
       COUNT(DISTINCT c_first_shipto_date_sk) FILTER (WHERE NOT found) AS dangling_keys
FROM (SELECT c_first_shipto_date_sk, c_first_shipto_date_sk IN (SELECT d_date_sk FROM date_dim WHERE d_date_sk IS NOT NULL) AS found FROM customer_extract)
UNION ALL
SELECT 'c_last_review_date_sk' AS source_column, COUNT(*) AS rows, COUNT(*) - COUNT(c_last_review_date_sk) AS nulls,
       COUNT(*) FILTER (WHERE c_last_review_date_sk IS NOT NULL AND NOT found) AS dangling_rows,
       COUNT(DISTINCT c_last_review_date_sk) FILTER (WHERE NOT found) AS dangling_keys
FROM (SELECT c_last_review_date_sk, c_last_review_date_sk IN (SELECT d_date_sk FROM date_dim WHERE d_date_sk IS NOT NULL) AS found FROM customer_extract)
UNION ALL
SELECT 'cs_item_sk' AS source_column, COUNT(*) AS rows, COUNT(*) - COUNT(cs_item_sk) AS nulls,
       COUNT(*) FILTER (WHERE cs_item_sk IS NOT NULL AND NOT found) AS dangling_rows,
       COUNT(DISTINCT cs_item_sk) FILTER (WHERE NOT found) AS dangling_keys
FROM (SELECT cs_item_sk, cs_item_sk IN (SELECT i_item_sk FROM item WHERE i_item_sk IS NOT NULL) AS found FROM catalog_sales)
UNION ALL
SELECT 'ws_item_sk' AS source_column, COUNT(*) AS rows, COUNT(*) - COUNT(ws_item_sk) AS nulls,
       COUNT(*) FILTER (WHERE ws_item_sk IS NOT NULL AND NOT found) AS dangling_rows,
       COUNT(DISTINCT ws_item_sk) FILTER (WHERE NOT found) AS dangling_keys
FROM (SELECT ws_item_sk, ws_item_sk IN (SELECT i_item_sk FROM item WHERE i_item_sk IS NOT NULL) AS found FROM web_sales)
UNION ALL
SELECT 'cs_warehouse_sk' AS source_column, COUNT(*) AS rows, COUNT(*) - COUNT(cs_warehouse_sk) AS nulls,
       COUNT(*) FILTER (WHERE cs_warehouse_sk IS NOT NULL AND NOT found) AS dangling_rows,
       COUNT(DISTINCT cs_warehouse_sk) FILTER (WHERE NOT found) AS dangling_keys
FROM (SELECT cs_warehouse_sk, cs_warehouse_sk IN (SELECT w_warehouse_sk FROM warehouse WHERE w_warehouse_sk IS NOT NULL) AS found FROM catalog_sales)
UNION ALL
SELECT 'ws_warehouse_sk' AS source_column, COUNT(*) AS rows, COUNT(*) - COUNT(ws_warehouse_sk) AS nulls,
       COUNT(*) FILTER (WHERE ws_warehouse_sk IS NOT NULL AND NOT found) AS dangling_rows,
       COUNT(DISTINCT ws_warehouse_sk) FILTER (WHERE NOT found) AS dangling_keys
FROM (SELECT ws_warehouse_sk, ws_warehouse_sk IN (SELECT w_warehouse_sk FROM warehouse WHERE w_warehouse_sk IS NOT NULL) AS found FROM web_sales)
UNION ALL
SELECT 'cs_bill_customer_sk' AS source_column, COUNT(*) AS rows, COUNT(*) - COUNT(cs_bill_customer_sk) AS nulls,
       COUNT(*) FILTER (WHERE cs_bill_customer_sk IS NOT NULL AND NOT found) AS dangling_rows,
       COUNT(DISTINCT cs_bill_customer_sk) FILTER (WHERE NOT found) AS dangling_keys
FROM (SELECT cs_bill_customer_sk, cs_bill_customer_sk IN (SELECT c_customer_sk FROM customer_extract WHERE c_customer_sk IS NOT NULL) AS found FROM catalog_sales)
UNION ALL
SELECT 'ws_bill_customer_sk' AS source_column, COUNT(*) AS rows, COUNT(*) - COUNT(ws_bill_customer_sk) AS nulls,
       COUNT(*) FILTER (WHERE ws_bill_customer_sk IS NOT NULL AND NOT found) AS dangling_rows,
       COUNT(DISTINCT ws_bill_customer_sk) FILTER (WHERE NOT found) AS dangling_keys
FROM (SELECT ws_bill_customer_sk, ws_bill_customer_sk IN (SELECT c_customer_sk FROM customer_extract WHERE c_customer_sk IS NOT NULL) AS found FROM web_sales)
UNION ALL
SELECT 'c_current_addr_sk' AS source_column, COUNT(*) AS rows, COUNT(*) - COUNT(c_current_addr_sk) AS nulls,
       COUNT(*) FILTER (WHERE c_current_addr_sk IS NOT NULL AND NOT found) AS dangling_rows,
       COUNT(DISTINCT c_current_addr_sk) FILTER (WHERE NOT found) AS dangling_keys
FROM (SELECT c_current_addr_sk, c_current_addr_sk IN (SELECT ca_address_sk FROM customer_address WHERE ca_address_sk IS NOT NULL) AS found FROM customer_extract)
UNION ALL
SELECT 'c_current_cdemo_sk' AS source_column, COUNT(*) AS rows, COUNT(*) - COUNT(c_current_cdemo_sk) AS nulls,
       COUNT(*) FILTER (WHERE c_current_cdemo_sk IS NOT NULL AND NOT found) AS dangling_rows,
       COUNT(DISTINCT c_current_cdemo_sk) FILTER (WHERE NOT found) AS dangling_keys
FROM (SELECT c_current_cdemo_sk, c_current_cdemo_sk IN (SELECT cd_demo_sk FROM customer_demographics WHERE cd_demo_sk IS NOT NULL) AS found FROM customer_extract)
UNION ALL
SELECT 'c_current_hdemo_sk' AS source_column, COUNT(*) AS rows, COUNT(*) - COUNT(c_current_hdemo_sk) AS nulls,
       COUNT(*) FILTER (WHERE c_current_hdemo_sk IS NOT NULL AND NOT found) AS dangling_rows,
       COUNT(DISTINCT c_current_hdemo_sk) FILTER (WHERE NOT found) AS dangling_keys
FROM (SELECT c_current_hdemo_sk, c_current_hdemo_sk IN (SELECT hd_demo_sk FROM household_demographics WHERE hd_demo_sk IS NOT NULL) AS found FROM customer_extract)
UNION ALL
SELECT 'hd_income_band_sk' AS source_column, COUNT(*) AS rows, COUNT(*) - COUNT(hd_income_band_sk) AS nulls,
       COUNT(*) FILTER (WHERE hd_income_band_sk IS NOT NULL AND NOT found) AS dangling_rows,
       COUNT(DISTINCT hd_income_band_sk) FILTER (WHERE NOT found) AS dangling_keys
FROM (SELECT hd_income_band_sk, hd_income_band_sk IN (SELECT ib_income_band_sk FROM income_band WHERE ib_income_band_sk IS NOT NULL) AS found FROM household_demographics)
UNION ALL
SELECT 'inv_date_sk' AS source_column, COUNT(*) AS rows, COUNT(*) - COUNT(day_sk) AS nulls,
       COUNT(*) FILTER (WHERE day_sk IS NOT NULL AND NOT found) AS dangling_rows,
       COUNT(DISTINCT day_sk) FILTER (WHERE NOT found) AS dangling_keys
FROM (SELECT day_sk, day_sk IN (SELECT d_date_sk FROM date_dim WHERE d_date_sk IS NOT NULL) AS found FROM stock)
UNION ALL
SELECT 'inv_item_sk' AS source_column, COUNT(*) AS rows, COUNT(*) - COUNT(item_sk) AS nulls,
       COUNT(*) FILTER (WHERE item_sk IS NOT NULL AND NOT found) AS dangling_rows,
       COUNT(DISTINCT item_sk) FILTER (WHERE NOT found) AS dangling_keys
FROM (SELECT item_sk, item_sk IN (SELECT i_item_sk FROM item WHERE i_item_sk IS NOT NULL) AS found FROM stock)
UNION ALL
SELECT 'inv_warehouse_sk' AS source_column, COUNT(*) AS rows, COUNT(*) - COUNT(warehouse_sk) AS nulls,
       COUNT(*) FILTER (WHERE warehouse_sk IS NOT NULL AND NOT found) AS dangling_rows,
       COUNT(DISTINCT warehouse_sk) FILTER (WHERE NOT found) AS dangling_keys
FROM (SELECT warehouse_sk, warehouse_sk IN (SELECT w_warehouse_sk FROM warehouse WHERE w_warehouse_sk IS NOT NULL) AS found FROM stock)
