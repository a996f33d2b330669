-- Per landed file: the most common count day of its valid lines (smallest on
-- ties), its landing time, and its valid and rejected line counts.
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
),
days AS (
    SELECT drop_file, d, COUNT(*) AS n FROM classified WHERE is_valid GROUP BY drop_file, d
),
top_day AS (
    SELECT drop_file, d AS count_day_sk
    FROM (SELECT *, row_number() OVER (PARTITION BY drop_file ORDER BY n DESC, d ASC) AS rk FROM days)
    WHERE rk = 1
)
SELECT f.drop_file, t.count_day_sk, f.drop_ts, f.valid_lines, f.rejected_lines
FROM (
    SELECT drop_file, MAX(drop_ts) AS drop_ts,
           CAST(COUNT(*) FILTER (WHERE is_valid) AS BIGINT) AS valid_lines,
           CAST(COUNT(*) FILTER (WHERE NOT is_valid) AS BIGINT) AS rejected_lines
    FROM classified GROUP BY drop_file
) f
LEFT JOIN top_day t ON t.drop_file = f.drop_file
