-- Yearly units sold over average weekly stock per item and warehouse.
WITH weekly AS (
    WITH lines AS (
        SELECT cs_warehouse_sk AS warehouse_sk, cs_item_sk AS item_sk,
               cs_sold_date_sk AS sold_date_sk, cs_quantity AS quantity,
               CAST(cs_sales_price * cs_quantity AS DECIMAL(38, 2)) AS sales_amt,
               cs_net_profit AS net_profit
        FROM catalog_sales
        WHERE cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL
          AND cs_sold_date_sk IS NOT NULL AND cs_sold_date_sk >= 0
        UNION ALL
        SELECT ws_warehouse_sk, ws_item_sk, ws_sold_date_sk, ws_quantity,
               CAST(ws_sales_price * ws_quantity AS DECIMAL(38, 2)), ws_net_profit
        FROM web_sales
        WHERE ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL
          AND ws_sold_date_sk IS NOT NULL AND ws_sold_date_sk >= 0
    ),
    weekly AS (
        SELECT l.warehouse_sk, l.item_sk, c.yr_num AS sold_yr_num, c.wk_num AS sold_wk_num,
               CAST(SUM(l.quantity) AS BIGINT) AS sum_qty_wk,
               CAST(SUM(l.sales_amt) AS DECIMAL(38, 2)) AS sum_amt_wk,
               CAST(SUM(l.net_profit) AS DECIMAL(38, 2)) AS sum_profit_wk
        FROM lines l
        JOIN date_dim c ON c.d_date_sk = l.sold_date_sk
        GROUP BY l.warehouse_sk, l.item_sk, c.yr_num, c.wk_num
        HAVING SUM(l.quantity) > 0
    ),
    starts AS (
        SELECT yr_num, wk_num, MIN(d_date_sk) AS sold_wk_sk
        FROM date_dim WHERE day_of_wk_num = 0
        GROUP BY yr_num, wk_num
    ),
    split AS (
        SELECT string_split(regexp_replace(line, '\r\z', ''), ',') AS parts
        FROM inventory_drops
    ),
    fields AS (
        SELECT len(parts) AS n,
               trim(parts[1]) AS f1, trim(parts[2]) AS f2, trim(parts[3]) AS f3,
               trim(parts[4]) AS f4
        FROM split
    ),
    typed AS (
        SELECT n, f4,
               CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS d,
               CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS i,
               CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS BIGINT) END AS w,
               CASE WHEN regexp_full_match(f4, '[+-]?[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END AS q
        FROM fields
    ),
    stock AS (
        SELECT t.w AS warehouse_sk, t.i AS item_sk, c.yr_num AS sold_yr_num, c.wk_num AS sold_wk_num,
               CAST(SUM(COALESCE(t.q, 0)) AS BIGINT) AS inv_qty_wk
        FROM typed t
        JOIN date_dim c ON c.d_date_sk = t.d
        WHERE t.n = 4 AND t.d IS NOT NULL AND t.i IS NOT NULL AND t.w IS NOT NULL
          AND (t.f4 = '' OR t.q IS NOT NULL)
        GROUP BY t.w, t.i, c.yr_num, c.wk_num
    ),
    joined AS (
        SELECT w.warehouse_sk, w.item_sk, s.sold_wk_sk, w.sold_wk_num, w.sold_yr_num,
               w.sum_qty_wk, w.sum_amt_wk, w.sum_profit_wk,
               COALESCE(k.inv_qty_wk, 0) AS inv_qty_wk
        FROM weekly w
        JOIN starts s ON s.yr_num = w.sold_yr_num AND s.wk_num = w.sold_wk_num
        LEFT JOIN stock k ON k.warehouse_sk = w.warehouse_sk AND k.item_sk = w.item_sk
                         AND k.sold_yr_num = w.sold_yr_num AND k.sold_wk_num = w.sold_wk_num
    ),
    measured AS (
        SELECT *,
               CAST((2 * CAST(sum_qty_wk AS HUGEINT) * 1000000 + 7) // 14 AS DECIMAL(38, 0))
                   * CAST(0.000001 AS DECIMAL(38, 6)) AS avg_qty_dy,
               CAST(sign(inv_qty_wk) * ((2 * abs(CAST(inv_qty_wk AS HUGEINT)) * 1000000 + sum_qty_wk)
                   // (2 * CAST(sum_qty_wk AS HUGEINT))) AS DECIMAL(38, 0))
                   * CAST(0.000001 AS DECIMAL(38, 6)) AS wks_sply
        FROM joined
    )
    SELECT warehouse_sk, item_sk, sold_wk_sk, sold_wk_num, sold_yr_num,
           sum_qty_wk, sum_amt_wk, sum_profit_wk,
           CAST(avg_qty_dy AS DECIMAL(38, 6)) AS avg_qty_dy, inv_qty_wk,
           CAST(wks_sply AS DECIMAL(38, 6)) AS wks_sply,
           (avg_qty_dy > 0 AND avg_qty_dy > inv_qty_wk) AS low_stock_flg_wk
    FROM measured
),
stock AS (
    WITH classified AS (
        SELECT drop_file, drop_ts, line_no, line, body, n, f4, d, i, w, q,
               (n = 4 AND d IS NOT NULL AND i IS NOT NULL AND w IS NOT NULL
                    AND (f4 = '' OR q IS NOT NULL)) AS is_valid
        FROM (
            SELECT *,
                   CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS d,
                   CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS i,
                   CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS BIGINT) END AS w,
                   CASE WHEN regexp_full_match(f4, '[+-]?[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END AS q
            FROM (
                SELECT *, len(parts) AS n, trim(parts[1]) AS f1, trim(parts[2]) AS f2,
                       trim(parts[3]) AS f3, trim(parts[4]) AS f4
                FROM (
                    SELECT drop_file, drop_ts, line_no, line,
                           regexp_replace(line, '\r\z', '') AS body,
                           string_split(regexp_replace(line, '\r\z', ''), ',') AS parts
                    FROM inventory_drops
                )
            )
        )
    )
    SELECT c.i AS item_sk, c.w AS warehouse_sk, d.yr_num, d.wk_num,
           CAST(SUM(COALESCE(c.q, 0)) AS BIGINT) AS inv_qty_wk,
           CAST(COUNT(*) AS BIGINT) AS stock_rows,
           CAST(COUNT(*) FILTER (WHERE c.q IS NULL) AS BIGINT) AS null_qty_rows
    FROM classified c
    JOIN date_dim d ON d.d_date_sk = c.d
    WHERE c.is_valid
    GROUP BY c.i, c.w, d.yr_num, d.wk_num
),
avg_stock AS (
    SELECT item_sk, warehouse_sk, yr_num, CAST(AVG(inv_qty_wk) AS DOUBLE) AS avg_stock
    FROM stock GROUP BY item_sk, warehouse_sk, yr_num
),
sold AS (
    SELECT item_sk, warehouse_sk, sold_yr_num AS yr_num, SUM(sum_qty_wk) AS units
    FROM weekly GROUP BY item_sk, warehouse_sk, sold_yr_num
)
SELECT a.item_sk, a.warehouse_sk, a.yr_num, a.avg_stock,
       CAST(COALESCE(s.units, 0) AS BIGINT) AS units_sold,
       CASE WHEN a.avg_stock <> 0 THEN COALESCE(s.units, 0) / a.avg_stock END AS turnover
FROM avg_stock a
LEFT JOIN sold s ON s.item_sk = a.item_sk AND s.warehouse_sk = a.warehouse_sk AND s.yr_num = a.yr_num
