-- Per tracked attribute: consecutive versions of a customer that differ in it,
-- and the distinct customers with such a change.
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
accepted AS (
    SELECT c.* FROM copies c
    JOIN (SELECT extract_date, customer_sk FROM copies
          GROUP BY extract_date, customer_sk HAVING COUNT(*) = 1) k
      USING (extract_date, customer_sk)
),
compared AS (
    SELECT *,
           row_number() OVER w AS rn,
           lag(salutation) OVER w AS p_salutation,
           lag(preferred_cust_flag) OVER w AS p_preferred_cust_flag,
           lag(first_sales_date_sk) OVER w AS p_first_sales_date_sk,
           lag(login) OVER w AS p_login,
           lag(current_cdemo_sk) OVER w AS p_current_cdemo_sk,
           lag(first_name) OVER w AS p_first_name,
           lag(current_hdemo_sk) OVER w AS p_current_hdemo_sk,
           lag(current_addr_sk) OVER w AS p_current_addr_sk,
           lag(last_name) OVER w AS p_last_name,
           lag(customer_id) OVER w AS p_customer_id,
           lag(last_review_date_sk) OVER w AS p_last_review_date_sk,
           lag(birth_month) OVER w AS p_birth_month,
           lag(birth_country) OVER w AS p_birth_country,
           lag(birth_year) OVER w AS p_birth_year,
           lag(birth_day) OVER w AS p_birth_day,
           lag(email_address) OVER w AS p_email_address,
           lag(first_shipto_date_sk) OVER w AS p_first_shipto_date_sk
    FROM accepted
    WINDOW w AS (PARTITION BY customer_sk ORDER BY extract_date)
),
history AS (
    SELECT salutation, preferred_cust_flag, first_sales_date_sk, customer_sk, login, current_cdemo_sk, first_name, current_hdemo_sk, current_addr_sk, last_name, customer_id, last_review_date_sk, birth_month, birth_country, birth_year, birth_day, email_address, first_shipto_date_sk,
           CAST(extract_date AS TIMESTAMP) AS start_date,
           CAST(lead(extract_date) OVER (PARTITION BY customer_sk ORDER BY extract_date) AS TIMESTAMP) AS end_date
    FROM compared
    WHERE rn = 1
       OR salutation IS DISTINCT FROM p_salutation
       OR preferred_cust_flag IS DISTINCT FROM p_preferred_cust_flag
       OR first_sales_date_sk IS DISTINCT FROM p_first_sales_date_sk
       OR login IS DISTINCT FROM p_login
       OR current_cdemo_sk IS DISTINCT FROM p_current_cdemo_sk
       OR first_name IS DISTINCT FROM p_first_name
       OR current_hdemo_sk IS DISTINCT FROM p_current_hdemo_sk
       OR current_addr_sk IS DISTINCT FROM p_current_addr_sk
       OR last_name IS DISTINCT FROM p_last_name
       OR customer_id IS DISTINCT FROM p_customer_id
       OR last_review_date_sk IS DISTINCT FROM p_last_review_date_sk
       OR birth_month IS DISTINCT FROM p_birth_month
       OR birth_country IS DISTINCT FROM p_birth_country
       OR birth_year IS DISTINCT FROM p_birth_year
       OR birth_day IS DISTINCT FROM p_birth_day
       OR email_address IS DISTINCT FROM p_email_address
       OR first_shipto_date_sk IS DISTINCT FROM p_first_shipto_date_sk
),
lagged AS (
    SELECT customer_sk, salutation, preferred_cust_flag, first_sales_date_sk, login, current_cdemo_sk, first_name, current_hdemo_sk, current_addr_sk, last_name, customer_id, last_review_date_sk, birth_month, birth_country, birth_year, birth_day, email_address, first_shipto_date_sk,
           row_number() OVER w AS vn,
           lag(salutation) OVER w AS p_salutation,
           lag(preferred_cust_flag) OVER w AS p_preferred_cust_flag,
           lag(first_sales_date_sk) OVER w AS p_first_sales_date_sk,
           lag(login) OVER w AS p_login,
           lag(current_cdemo_sk) OVER w AS p_current_cdemo_sk,
           lag(first_name) OVER w AS p_first_name,
           lag(current_hdemo_sk) OVER w AS p_current_hdemo_sk,
           lag(current_addr_sk) OVER w AS p_current_addr_sk,
           lag(last_name) OVER w AS p_last_name,
           lag(customer_id) OVER w AS p_customer_id,
           lag(last_review_date_sk) OVER w AS p_last_review_date_sk,
           lag(birth_month) OVER w AS p_birth_month,
           lag(birth_country) OVER w AS p_birth_country,
           lag(birth_year) OVER w AS p_birth_year,
           lag(birth_day) OVER w AS p_birth_day,
           lag(email_address) OVER w AS p_email_address,
           lag(first_shipto_date_sk) OVER w AS p_first_shipto_date_sk
    FROM history
    WINDOW w AS (PARTITION BY customer_sk ORDER BY start_date)
),
changes AS (
    SELECT customer_sk,
           (p_salutation IS DISTINCT FROM salutation) AS d_salutation,
           (p_preferred_cust_flag IS DISTINCT FROM preferred_cust_flag) AS d_preferred_cust_flag,
           (p_first_sales_date_sk IS DISTINCT FROM first_sales_date_sk) AS d_first_sales_date_sk,
           (p_login IS DISTINCT FROM login) AS d_login,
           (p_current_cdemo_sk IS DISTINCT FROM current_cdemo_sk) AS d_current_cdemo_sk,
           (p_first_name IS DISTINCT FROM first_name) AS d_first_name,
           (p_current_hdemo_sk IS DISTINCT FROM current_hdemo_sk) AS d_current_hdemo_sk,
           (p_current_addr_sk IS DISTINCT FROM current_addr_sk) AS d_current_addr_sk,
           (p_last_name IS DISTINCT FROM last_name) AS d_last_name,
           (p_customer_id IS DISTINCT FROM customer_id) AS d_customer_id,
           (p_last_review_date_sk IS DISTINCT FROM last_review_date_sk) AS d_last_review_date_sk,
           (p_birth_month IS DISTINCT FROM birth_month) AS d_birth_month,
           (p_birth_country IS DISTINCT FROM birth_country) AS d_birth_country,
           (p_birth_year IS DISTINCT FROM birth_year) AS d_birth_year,
           (p_birth_day IS DISTINCT FROM birth_day) AS d_birth_day,
           (p_email_address IS DISTINCT FROM email_address) AS d_email_address,
           (p_first_shipto_date_sk IS DISTINCT FROM first_shipto_date_sk) AS d_first_shipto_date_sk
    FROM lagged WHERE vn > 1
)
SELECT 'salutation' AS attribute, CAST(COUNT(*) FILTER (WHERE d_salutation) AS BIGINT) AS changes,
       CAST(COUNT(DISTINCT customer_sk) FILTER (WHERE d_salutation) AS BIGINT) AS customers FROM changes
UNION ALL
SELECT 'preferred_cust_flag' AS attribute, CAST(COUNT(*) FILTER (WHERE d_preferred_cust_flag) AS BIGINT) AS changes,
       CAST(COUNT(DISTINCT customer_sk) FILTER (WHERE d_preferred_cust_flag) AS BIGINT) AS customers FROM changes
UNION ALL
SELECT 'first_sales_date_sk' AS attribute, CAST(COUNT(*) FILTER (WHERE d_first_sales_date_sk) AS BIGINT) AS changes,
       CAST(COUNT(DISTINCT customer_sk) FILTER (WHERE d_first_sales_date_sk) AS BIGINT) AS customers FROM changes
UNION ALL
SELECT 'login' AS attribute, CAST(COUNT(*) FILTER (WHERE d_login) AS BIGINT) AS changes,
       CAST(COUNT(DISTINCT customer_sk) FILTER (WHERE d_login) AS BIGINT) AS customers FROM changes
UNION ALL
SELECT 'current_cdemo_sk' AS attribute, CAST(COUNT(*) FILTER (WHERE d_current_cdemo_sk) AS BIGINT) AS changes,
       CAST(COUNT(DISTINCT customer_sk) FILTER (WHERE d_current_cdemo_sk) AS BIGINT) AS customers FROM changes
UNION ALL
SELECT 'first_name' AS attribute, CAST(COUNT(*) FILTER (WHERE d_first_name) AS BIGINT) AS changes,
       CAST(COUNT(DISTINCT customer_sk) FILTER (WHERE d_first_name) AS BIGINT) AS customers FROM changes
UNION ALL
SELECT 'current_hdemo_sk' AS attribute, CAST(COUNT(*) FILTER (WHERE d_current_hdemo_sk) AS BIGINT) AS changes,
       CAST(COUNT(DISTINCT customer_sk) FILTER (WHERE d_current_hdemo_sk) AS BIGINT) AS customers FROM changes
UNION ALL
SELECT 'current_addr_sk' AS attribute, CAST(COUNT(*) FILTER (WHERE d_current_addr_sk) AS BIGINT) AS changes,
       CAST(COUNT(DISTINCT customer_sk) FILTER (WHERE d_current_addr_sk) AS BIGINT) AS customers FROM changes
UNION ALL
SELECT 'last_name' AS attribute, CAST(COUNT(*) FILTER (WHERE d_last_name) AS BIGINT) AS changes,
       CAST(COUNT(DISTINCT customer_sk) FILTER (WHERE d_last_name) AS BIGINT) AS customers FROM changes
UNION ALL
SELECT 'customer_id' AS attribute, CAST(COUNT(*) FILTER (WHERE d_customer_id) AS BIGINT) AS changes,
       CAST(COUNT(DISTINCT customer_sk) FILTER (WHERE d_customer_id) AS BIGINT) AS customers FROM changes
UNION ALL
SELECT 'last_review_date_sk' AS attribute, CAST(COUNT(*) FILTER (WHERE d_last_review_date_sk) AS BIGINT) AS changes,
       CAST(COUNT(DISTINCT customer_sk) FILTER (WHERE d_last_review_date_sk) AS BIGINT) AS customers FROM changes
UNION ALL
SELECT 'birth_month' AS attribute, CAST(COUNT(*) FILTER (WHERE d_birth_month) AS BIGINT) AS changes,
       CAST(COUNT(DISTINCT customer_sk) FILTER (WHERE d_birth_month) AS BIGINT) AS customers FROM changes
UNION ALL
SELECT 'birth_country' AS attribute, CAST(COUNT(*) FILTER (WHERE d_birth_country) AS BIGINT) AS changes,
       CAST(COUNT(DISTINCT customer_sk) FILTER (WHERE d_birth_country) AS BIGINT) AS customers FROM changes
UNION ALL
SELECT 'birth_year' AS attribute, CAST(COUNT(*) FILTER (WHERE d_birth_year) AS BIGINT) AS changes,
       CAST(COUNT(DISTINCT customer_sk) FILTER (WHERE d_birth_year) AS BIGINT) AS customers FROM changes
UNION ALL
SELECT 'birth_day' AS attribute, CAST(COUNT(*) FILTER (WHERE d_birth_day) AS BIGINT) AS changes,
       CAST(COUNT(DISTINCT customer_sk) FILTER (WHERE d_birth_day) AS BIGINT) AS customers FROM changes
UNION ALL
SELECT 'email_address' AS attribute, CAST(COUNT(*) FILTER (WHERE d_email_address) AS BIGINT) AS changes,
       CAST(COUNT(DISTINCT customer_sk) FILTER (WHERE d_email_address) AS BIGINT) AS customers FROM changes
UNION ALL
SELECT 'first_shipto_date_sk' AS attribute, CAST(COUNT(*) FILTER (WHERE d_first_shipto_date_sk) AS BIGINT) AS changes,
       CAST(COUNT(DISTINCT customer_sk) FILTER (WHERE d_first_shipto_date_sk) AS BIGINT) AS customers FROM changes
