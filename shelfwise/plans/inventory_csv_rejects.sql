-- Every rejected line of every landed stock-count file with its reason:
-- 'blank' (only spaces after dropping a trailing CR), 'field_count' (not four
-- comma-separated fields) or 'bad_value' (a field is not a 64-bit integer).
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
SELECT drop_file, line_no, line,
       CASE WHEN trim(body) = '' THEN 'blank'
            WHEN n <> 4 THEN 'field_count'
            ELSE 'bad_value' END AS reason
FROM classified
WHERE NOT is_valid
