-- Counts whose stock was sold by the day of the next count, and the day it ran out.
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
spans AS (
    SELECT *, LEAD(count_day_sk) OVER (PARTITION BY item_sk, warehouse_sk ORDER BY count_day_sk) AS next_day_sk FROM counts
),
daily AS (
    SELECT item_sk, warehouse_sk, sold_date_sk, SUM(quantity) AS sold FROM lines GROUP BY ALL
),
running AS (
    SELECT s.*, d.sold_date_sk,
           SUM(d.sold) OVER (PARTITION BY s.item_sk, s.warehouse_sk, s.count_day_sk ORDER BY d.sold_date_sk) AS sold
    FROM spans s JOIN daily d ON d.item_sk = s.item_sk AND d.warehouse_sk = s.warehouse_sk
                             AND d.sold_date_sk > s.count_day_sk AND (s.next_day_sk IS NULL OR d.sold_date_sk <= s.next_day_sk)
    WHERE s.counted > 0
)
SELECT item_sk, warehouse_sk, count_day_sk, counted, MIN(sold_date_sk) AS run_out_day_sk,
       CAST(MIN_BY(sold, sold_date_sk) AS BIGINT) AS sold
FROM running WHERE sold >= counted GROUP BY item_sk, warehouse_sk, count_day_sk, counted
UNION ALL
SELECT item_sk, warehouse_sk, count_day_sk, counted, count_day_sk, 0 FROM counts WHERE counted <= 0
