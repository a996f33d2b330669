-- Stock per item, warehouse and calendar week of the count day over every
-- valid line of every landed file; NULL quantity counts as 0.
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
