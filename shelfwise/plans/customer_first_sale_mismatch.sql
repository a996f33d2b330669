-- Current customers whose recorded first sale is missing or differs from their first sale.
WITH lines AS (
    SELECT 'catalog' AS channel, cs_warehouse_sk AS warehouse_sk, cs_item_sk AS item_sk,
           cs_sold_date_sk AS sold_date_sk, cs_quantity AS quantity, cs_bill_customer_sk AS bill_customer_sk,
           CAST(cs_sales_price * cs_quantity AS DECIMAL(38, 2)) AS sales_amt
    FROM catalog_sales
    WHERE cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL
      AND cs_sold_date_sk IS NOT NULL AND cs_sold_date_sk >= 0
    UNION ALL
    SELECT 'web', ws_warehouse_sk, ws_item_sk, ws_sold_date_sk, ws_quantity, ws_bill_customer_sk,
           CAST(ws_sales_price * ws_quantity AS DECIMAL(38, 2))
    FROM web_sales
    WHERE ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL
      AND ws_sold_date_sk IS NOT NULL AND ws_sold_date_sk >= 0
),
dim AS (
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
    SELECT * FROM dim
),
first AS (SELECT bill_customer_sk, MIN(sold_date_sk) AS first_actual FROM lines GROUP BY bill_customer_sk)
SELECT m.customer_sk, m.first_sales_date_sk AS recorded, f.first_actual
FROM dim m JOIN first f ON f.bill_customer_sk = m.customer_sk
WHERE m.first_sales_date_sk IS NULL OR m.first_sales_date_sk <> f.first_actual
