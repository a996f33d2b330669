-- Spare stock that fills shortages of the same week and item, and outside orders for
-- the rest: both sides laid end to end from large to small, matched where they overlap.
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
movements AS (
    SELECT yr_num, wk_num, item_sk, warehouse_sk, -SUM(quantity) AS units
    FROM lines JOIN date_dim ON d_date_sk = sold_date_sk GROUP BY ALL HAVING SUM(quantity) > 0
    UNION ALL
    SELECT yr_num, wk_num, item_sk, warehouse_sk, SUM(COALESCE(quantity, 0))
    FROM stock JOIN date_dim ON d_date_sk = day_sk GROUP BY ALL
),
balance AS (
    SELECT yr_num, wk_num, item_sk, warehouse_sk, SUM(units) AS units
    FROM movements WHERE warehouse_sk IS NOT NULL GROUP BY ALL HAVING SUM(units) <> 0
),
laid AS (
    SELECT *, SUM(abs(units)) OVER (PARTITION BY yr_num, wk_num, item_sk, units > 0
                                    ORDER BY abs(units) DESC, warehouse_sk ROWS UNBOUNDED PRECEDING) AS upto
    FROM balance
),
ranges AS (
    SELECT *, upto - abs(units) AS since FROM laid
    UNION ALL
    SELECT yr_num, wk_num, item_sk, NULL, 1, 1000000000000000, COALESCE(MAX(upto) FILTER (WHERE units > 0), 0)
    FROM laid GROUP BY yr_num, wk_num, item_sk
)
SELECT yr_num, wk_num, item_sk, s.warehouse_sk AS from_warehouse_sk, t.warehouse_sk AS to_warehouse_sk,
       CAST(LEAST(s.upto, t.upto) - GREATEST(s.since, t.since) AS BIGINT) AS units
FROM ranges s JOIN ranges t USING (yr_num, wk_num, item_sk)
WHERE s.units > 0 AND t.units < 0 AND LEAST(s.upto, t.upto) > GREATEST(s.since, t.since)
