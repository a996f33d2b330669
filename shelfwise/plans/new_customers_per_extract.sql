-- Per copy: distinct customers, those never seen before, and those back after
-- missing from the previous copy.
WITH keys AS (
    SELECT DISTINCT extract_date, c_customer_sk FROM customer_extract
),
dates AS (
    SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS previous_date
    FROM (SELECT DISTINCT extract_date FROM customer_extract)
),
seen AS (
    SELECT k.extract_date, d.previous_date,
           lag(k.extract_date) OVER (PARTITION BY k.c_customer_sk ORDER BY k.extract_date) AS last_seen
    FROM keys k JOIN dates d USING (extract_date)
)
SELECT extract_date, CAST(COUNT(*) AS BIGINT) AS total,
       CAST(COUNT(*) FILTER (WHERE last_seen IS NULL) AS BIGINT) AS first_seen,
       CAST(COUNT(*) FILTER (WHERE last_seen IS NOT NULL AND last_seen <> previous_date) AS BIGINT) AS returned
FROM seen GROUP BY extract_date
