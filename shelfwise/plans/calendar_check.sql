-- Breaches of the calendar contract; empty when the calendar is sound.
WITH weeks AS (
    SELECT yr_num, wk_num, COUNT(*) AS days, COUNT(*) FILTER (WHERE day_of_wk_num = 0) AS starts
    FROM date_dim GROUP BY yr_num, wk_num
)
SELECT 'duplicate_key' AS rule, d_date_sk AS subject FROM date_dim GROUP BY d_date_sk HAVING COUNT(*) > 1
UNION ALL SELECT 'week_start', yr_num * 100 + wk_num FROM weeks WHERE starts <> 1
UNION ALL SELECT 'week_size', yr_num * 100 + wk_num FROM weeks WHERE days <> 7
UNION ALL
SELECT 'gap', d_date_sk FROM (SELECT DISTINCT d_date_sk FROM date_dim) k
WHERE d_date_sk < (SELECT MAX(d_date_sk) FROM date_dim)
  AND d_date_sk + 1 NOT IN (SELECT d_date_sk FROM date_dim)
