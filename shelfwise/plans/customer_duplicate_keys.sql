-- Keys that occur more than once in one copy, with their row count and the
-- number of distinct rows among them.
SELECT extract_date, c_customer_sk, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(DISTINCT customer_extract) AS BIGINT) AS distinct_rows,
       COUNT(DISTINCT customer_extract) > 1 AS conflicting
FROM customer_extract
GROUP BY extract_date, c_customer_sk
HAVING COUNT(*) > 1
