-- Each stock count against the previous one of its item and warehouse: the units
-- sold between the two, and what neither explains (received or lost).
WITH lines AS (
    SELECT cs_item_sk AS item_sk, cs_warehouse_sk AS warehouse_sk, cs_sold_date_sk AS sold_date_sk, cs_quantity AS quantity
    FROM catalog_sales
    WHERE cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL AND cs_sold_date_sk >= 0
    UNION ALL
    SELECT ws_item_sk AS item_sk, ws_warehouse_sk AS warehouse_sk, ws_sold_date_sk AS sold_date_sk, ws_quantity AS quantity
    FROM web_sales
    WHERE ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL AND ws_sold_date_sk >= 0
),
fields AS (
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
),
counts AS (
    SELECT item_sk, warehouse_sk, day_sk AS count_day_sk, CAST(SUM(quantity) AS BIGINT) AS counted
    FROM stock WHERE quantity IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT *, LAG(count_day_sk) OVER w AS prev_day_sk, LAG(counted) OVER w AS prev_counted
    FROM counts WINDOW w AS (PARTITION BY item_sk, warehouse_sk ORDER BY count_day_sk)
),
sales AS (
    SELECT p.item_sk, p.warehouse_sk, p.count_day_sk, CAST(SUM(l.quantity) AS BIGINT) AS sold
    FROM pairs p JOIN lines l ON l.item_sk = p.item_sk AND l.warehouse_sk = p.warehouse_sk
                             AND l.sold_date_sk > p.prev_day_sk AND l.sold_date_sk <= p.count_day_sk
    GROUP BY ALL
)
SELECT item_sk, warehouse_sk, count_day_sk, counted, prev_day_sk, prev_counted, COALESCE(sold, 0) AS sold,
       counted - prev_counted + COALESCE(sold, 0) AS unexplained
FROM pairs LEFT JOIN sales USING (item_sk, warehouse_sk, count_day_sk)
WHERE prev_day_sk IS NOT NULL
