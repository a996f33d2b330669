-- Per column of the customer dimension: rows, NULLs and the filled share.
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
dim AS (
    SELECT h.salutation,
           h.preferred_cust_flag,
           h.first_sales_date_sk,
           h.customer_sk,
           h.login,
           h.current_cdemo_sk,
           h.first_name,
           h.current_hdemo_sk,
           h.current_addr_sk,
           h.last_name,
           h.customer_id,
           h.last_review_date_sk,
           h.birth_month,
           h.birth_country,
           h.birth_year,
           h.birth_day,
           h.email_address,
           h.first_shipto_date_sk,
           a.ca_street_name AS street_name,
           a.ca_suite_number AS suite_number,
           a.ca_state AS state,
           a.ca_location_type AS location_type,
           a.ca_country AS country,
           a.ca_address_id AS address_id,
           a.ca_county AS county,
           a.ca_street_number AS street_number,
           a.ca_zip AS zip,
           a.ca_city AS city,
           a.ca_gmt_offset AS gmt_offset,
           cd.cd_dep_employed_count AS dep_employed_count,
           cd.cd_dep_count AS dep_count,
           cd.cd_credit_rating AS credit_rating,
           cd.cd_education_status AS education_status,
           cd.cd_purchase_estimate AS purchase_estimate,
           cd.cd_marital_status AS marital_status,
           cd.cd_dep_college_count AS dep_college_count,
           cd.cd_gender AS gender,
           hd.hd_buy_potential AS buy_potential,
           hd.hd_dep_count AS hd_dep_count,
           hd.hd_vehicle_count AS vehicle_count,
           hd.hd_income_band_sk AS income_band_sk,
           ib.ib_lower_bound AS lower_bound,
           ib.ib_upper_bound AS upper_bound,
           h.start_date,
           h.end_date
    FROM history h
    LEFT JOIN customer_address a ON a.ca_address_sk = h.current_addr_sk
    LEFT JOIN customer_demographics cd ON cd.cd_demo_sk = h.current_cdemo_sk
    LEFT JOIN household_demographics hd ON hd.hd_demo_sk = h.current_hdemo_sk
    LEFT JOIN income_band ib ON ib.ib_income_band_sk = hd.hd_income_band_sk
    WHERE h.end_date IS NULL
)
SELECT 'salutation' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(salutation) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(salutation) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'preferred_cust_flag' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(preferred_cust_flag) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(preferred_cust_flag) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'first_sales_date_sk' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(first_sales_date_sk) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(first_sales_date_sk) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'customer_sk' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(customer_sk) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(customer_sk) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'login' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(login) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(login) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'current_cdemo_sk' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(current_cdemo_sk) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(current_cdemo_sk) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'first_name' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(first_name) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(first_name) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'current_hdemo_sk' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(current_hdemo_sk) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(current_hdemo_sk) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'current_addr_sk' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(current_addr_sk) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(current_addr_sk) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'last_name' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(last_name) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(last_name) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'customer_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(customer_id) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(customer_id) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'last_review_date_sk' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(last_review_date_sk) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(last_review_date_sk) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'birth_month' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(birth_month) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(birth_month) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'birth_country' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(birth_country) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(birth_country) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'birth_year' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(birth_year) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(birth_year) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'birth_day' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(birth_day) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(birth_day) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'email_address' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(email_address) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(email_address) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'first_shipto_date_sk' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(first_shipto_date_sk) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(first_shipto_date_sk) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'street_name' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(street_name) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(street_name) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'suite_number' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(suite_number) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(suite_number) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'state' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(state) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(state) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'location_type' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(location_type) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(location_type) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'country' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(country) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(country) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'address_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(address_id) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(address_id) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'county' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(county) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(county) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'street_number' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(street_number) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(street_number) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'zip' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(zip) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(zip) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'city' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(city) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(city) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'gmt_offset' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(gmt_offset) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(gmt_offset) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'dep_employed_count' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(dep_employed_count) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(dep_employed_count) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'dep_count' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(dep_count) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(dep_count) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'credit_rating' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(credit_rating) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(credit_rating) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'education_status' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(education_status) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(education_status) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'purchase_estimate' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(purchase_estimate) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(purchase_estimate) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'marital_status' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(marital_status) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(marital_status) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'dep_college_count' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(dep_college_count) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(dep_college_count) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'gender' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(gender) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(gender) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'buy_potential' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(buy_potential) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(buy_potential) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'hd_dep_count' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(hd_dep_count) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(hd_dep_count) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'vehicle_count' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(vehicle_count) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(vehicle_count) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'income_band_sk' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(income_band_sk) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(income_band_sk) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'lower_bound' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(lower_bound) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(lower_bound) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'upper_bound' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(upper_bound) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(upper_bound) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'start_date' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(start_date) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(start_date) / COUNT(*) END AS fill_rate FROM dim
UNION ALL
SELECT 'end_date' AS column_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(end_date) AS BIGINT) AS nulls,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COUNT(end_date) / COUNT(*) END AS fill_rate FROM dim
