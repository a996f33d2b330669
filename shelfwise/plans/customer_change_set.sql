-- Each copy after the first compared with the previous copy: every key is new,
-- removed, changed (with the number of differing attributes) or unchanged.
-- Keys with differing rows within either copy are left out for that pair.
WITH copies AS (
    SELECT DISTINCT extract_date,
           c_salutation AS salutation,
           c_preferred_cust_flag AS preferred_cust_flag,
           c_first_sales_date_sk AS first_sales_date_sk,
           c_customer_sk AS customer_sk,
           c_login AS login,
           c_current_cdemo_sk AS current_cdemo_sk,
           c_first_name AS first_name,
           c_current_hdemo_sk AS current_hdemo_sk,
           c_current_addr_sk AS current_addr_sk,
           c_last_name AS last_name,
           c_customer_id AS customer_id,
           c_last_review_date_sk AS last_review_date_sk,
           c_birth_month AS birth_month,
           c_birth_country AS birth_country,
           c_birth_year AS birth_year,
           c_birth_day AS birth_day,
           c_email_address AS email_address,
           c_first_shipto_date_sk AS first_shipto_date_sk
    FROM customer_extract
),
counted AS (
    SELECT *, COUNT(*) OVER (PARTITION BY extract_date, customer_sk) AS n FROM copies
),
dates AS (
    SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS previous_date
    FROM (SELECT DISTINCT extract_date FROM customer_extract)
),
pairs AS (
    SELECT d.extract_date, d.previous_date FROM dates d WHERE d.previous_date IS NOT NULL
),
cur AS (SELECT p.extract_date, c.* EXCLUDE (extract_date) FROM pairs p JOIN counted c ON c.extract_date = p.extract_date),
prev AS (SELECT p.extract_date, c.* EXCLUDE (extract_date) FROM pairs p JOIN counted c ON c.extract_date = p.previous_date),
bad AS (
    SELECT extract_date, customer_sk FROM cur WHERE n > 1
    UNION SELECT extract_date, customer_sk FROM prev WHERE n > 1
),
joined AS (
    SELECT COALESCE(c.extract_date, p.extract_date) AS extract_date,
           COALESCE(c.customer_sk, p.customer_sk) AS customer_sk,
           c.customer_sk IS NOT NULL AS has_c, p.customer_sk IS NOT NULL AS has_p,
           CASE WHEN c.salutation IS DISTINCT FROM p.salutation THEN 1 ELSE 0 END +
           CASE WHEN c.preferred_cust_flag IS DISTINCT FROM p.preferred_cust_flag THEN 1 ELSE 0 END +
           CASE WHEN c.first_sales_date_sk IS DISTINCT FROM p.first_sales_date_sk THEN 1 ELSE 0 END +
           CASE WHEN c.login IS DISTINCT FROM p.login THEN 1 ELSE 0 END +
           CASE WHEN c.current_cdemo_sk IS DISTINCT FROM p.current_cdemo_sk THEN 1 ELSE 0 END +
           CASE WHEN c.first_name IS DISTINCT FROM p.first_name THEN 1 ELSE 0 END +
           CASE WHEN c.current_hdemo_sk IS DISTINCT FROM p.current_hdemo_sk THEN 1 ELSE 0 END +
           CASE WHEN c.current_addr_sk IS DISTINCT FROM p.current_addr_sk THEN 1 ELSE 0 END +
           CASE WHEN c.last_name IS DISTINCT FROM p.last_name THEN 1 ELSE 0 END +
           CASE WHEN c.customer_id IS DISTINCT FROM p.customer_id THEN 1 ELSE 0 END +
           CASE WHEN c.last_review_date_sk IS DISTINCT FROM p.last_review_date_sk THEN 1 ELSE 0 END +
           CASE WHEN c.birth_month IS DISTINCT FROM p.birth_month THEN 1 ELSE 0 END +
           CASE WHEN c.birth_country IS DISTINCT FROM p.birth_country THEN 1 ELSE 0 END +
           CASE WHEN c.birth_year IS DISTINCT FROM p.birth_year THEN 1 ELSE 0 END +
           CASE WHEN c.birth_day IS DISTINCT FROM p.birth_day THEN 1 ELSE 0 END +
           CASE WHEN c.email_address IS DISTINCT FROM p.email_address THEN 1 ELSE 0 END +
           CASE WHEN c.first_shipto_date_sk IS DISTINCT FROM p.first_shipto_date_sk THEN 1 ELSE 0 END AS diffs
    FROM cur c FULL OUTER JOIN prev p
      ON c.extract_date = p.extract_date AND c.customer_sk = p.customer_sk
)
SELECT extract_date, customer_sk,
       CASE WHEN NOT has_p THEN 'new' WHEN NOT has_c THEN 'removed'
            WHEN diffs > 0 THEN 'changed' ELSE 'unchanged' END AS change_type,
       CAST(CASE WHEN has_c AND has_p THEN diffs ELSE 0 END AS INTEGER) AS changed_columns
FROM joined j
WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.extract_date = j.extract_date AND b.customer_sk = j.customer_sk)
