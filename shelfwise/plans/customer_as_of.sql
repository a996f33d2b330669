-- The version of each customer valid on 2003-01-08 (versions read as [start, end)).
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
)
SELECT customer_sk, customer_id, email_address, current_addr_sk, last_name, start_date
FROM history
WHERE start_date <= TIMESTAMP '2003-01-08'
  AND (end_date IS NULL OR end_date > TIMESTAMP '2003-01-08')
