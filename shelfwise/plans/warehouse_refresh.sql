-- Row counts of the four tables one refresh from empty targets publishes:
-- customer history, customer dimension, daily fact and weekly fact.
SELECT 'customer_snapshot' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM (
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
    SELECT * FROM history
)
UNION ALL
SELECT 'customer_dim' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM (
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
)
UNION ALL
SELECT 'daily_aggregated_sales' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM (
    WITH lines AS (
        SELECT cs_warehouse_sk AS warehouse_sk, cs_item_sk AS item_sk,
               cs_sold_date_sk AS sold_date_sk, cs_quantity AS quantity,
               CAST(cs_sales_price * cs_quantity AS DECIMAL(38, 2)) AS sales_amt,
               cs_net_profit AS net_profit
        FROM catalog_sales
        WHERE cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL
          AND cs_sold_date_sk IS NOT NULL AND cs_sold_date_sk >= 0
        UNION ALL
        SELECT ws_warehouse_sk, ws_item_sk, ws_sold_date_sk, ws_quantity,
               CAST(ws_sales_price * ws_quantity AS DECIMAL(38, 2)), ws_net_profit
        FROM web_sales
        WHERE ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL
          AND ws_sold_date_sk IS NOT NULL AND ws_sold_date_sk >= 0
    ),
    daily AS (
        SELECT warehouse_sk, item_sk, sold_date_sk,
               CAST(SUM(quantity) AS BIGINT) AS daily_qty,
               CAST(SUM(sales_amt) AS DECIMAL(38, 2)) AS daily_sales_amt,
               CAST(SUM(net_profit) AS DECIMAL(38, 2)) AS daily_net_profit
        FROM lines
        GROUP BY warehouse_sk, item_sk, sold_date_sk
    )
    SELECT d.warehouse_sk, d.item_sk, d.sold_date_sk,
           c.wk_num AS sold_wk_num, c.yr_num AS sold_yr_num,
           d.daily_qty, d.daily_sales_amt, d.daily_net_profit
    FROM daily d
    LEFT JOIN date_dim c ON c.d_date_sk = d.sold_date_sk
)
UNION ALL
SELECT 'weekly_sales_inventory' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM (
    WITH lines AS (
        SELECT cs_warehouse_sk AS warehouse_sk, cs_item_sk AS item_sk,
               cs_sold_date_sk AS sold_date_sk, cs_quantity AS quantity,
               CAST(cs_sales_price * cs_quantity AS DECIMAL(38, 2)) AS sales_amt,
               cs_net_profit AS net_profit
        FROM catalog_sales
        WHERE cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL
          AND cs_sold_date_sk IS NOT NULL AND cs_sold_date_sk >= 0
        UNION ALL
        SELECT ws_warehouse_sk, ws_item_sk, ws_sold_date_sk, ws_quantity,
               CAST(ws_sales_price * ws_quantity AS DECIMAL(38, 2)), ws_net_profit
        FROM web_sales
        WHERE ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL
          AND ws_sold_date_sk IS NOT NULL AND ws_sold_date_sk >= 0
    ),
    weekly AS (
        SELECT l.warehouse_sk, l.item_sk, c.yr_num AS sold_yr_num, c.wk_num AS sold_wk_num,
               CAST(SUM(l.quantity) AS BIGINT) AS sum_qty_wk,
               CAST(SUM(l.sales_amt) AS DECIMAL(38, 2)) AS sum_amt_wk,
               CAST(SUM(l.net_profit) AS DECIMAL(38, 2)) AS sum_profit_wk
        FROM lines l
        JOIN date_dim c ON c.d_date_sk = l.sold_date_sk
        GROUP BY l.warehouse_sk, l.item_sk, c.yr_num, c.wk_num
        HAVING SUM(l.quantity) > 0
    ),
    starts AS (
        SELECT yr_num, wk_num, MIN(d_date_sk) AS sold_wk_sk
        FROM date_dim WHERE day_of_wk_num = 0
        GROUP BY yr_num, wk_num
    ),
    split AS (
        SELECT string_split(regexp_replace(line, '\r\z', ''), ',') AS parts
        FROM inventory_drops
    ),
    fields AS (
        SELECT len(parts) AS n,
               trim(parts[1]) AS f1, trim(parts[2]) AS f2, trim(parts[3]) AS f3,
               trim(parts[4]) AS f4
        FROM split
    ),
    typed AS (
        SELECT n, f4,
               CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS d,
               CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS i,
               CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS BIGINT) END AS w,
               CASE WHEN regexp_full_match(f4, '[+-]?[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END AS q
        FROM fields
    ),
    stock AS (
        SELECT t.w AS warehouse_sk, t.i AS item_sk, c.yr_num AS sold_yr_num, c.wk_num AS sold_wk_num,
               CAST(SUM(COALESCE(t.q, 0)) AS BIGINT) AS inv_qty_wk
        FROM typed t
        JOIN date_dim c ON c.d_date_sk = t.d
        WHERE t.n = 4 AND t.d IS NOT NULL AND t.i IS NOT NULL AND t.w IS NOT NULL
          AND (t.f4 = '' OR t.q IS NOT NULL)
        GROUP BY t.w, t.i, c.yr_num, c.wk_num
    ),
    joined AS (
        SELECT w.warehouse_sk, w.item_sk, s.sold_wk_sk, w.sold_wk_num, w.sold_yr_num,
               w.sum_qty_wk, w.sum_amt_wk, w.sum_profit_wk,
               COALESCE(k.inv_qty_wk, 0) AS inv_qty_wk
        FROM weekly w
        JOIN starts s ON s.yr_num = w.sold_yr_num AND s.wk_num = w.sold_wk_num
        LEFT JOIN stock k ON k.warehouse_sk = w.warehouse_sk AND k.item_sk = w.item_sk
                         AND k.sold_yr_num = w.sold_yr_num AND k.sold_wk_num = w.sold_wk_num
    ),
    measured AS (
        SELECT *,
               CAST((2 * CAST(sum_qty_wk AS HUGEINT) * 1000000 + 7) // 14 AS DECIMAL(38, 0))
                   * CAST(0.000001 AS DECIMAL(38, 6)) AS avg_qty_dy,
               CAST(sign(inv_qty_wk) * ((2 * abs(CAST(inv_qty_wk AS HUGEINT)) * 1000000 + sum_qty_wk)
                   // (2 * CAST(sum_qty_wk AS HUGEINT))) AS DECIMAL(38, 0))
                   * CAST(0.000001 AS DECIMAL(38, 6)) AS wks_sply
        FROM joined
    )
    SELECT warehouse_sk, item_sk, sold_wk_sk, sold_wk_num, sold_yr_num,
           sum_qty_wk, sum_amt_wk, sum_profit_wk,
           CAST(avg_qty_dy AS DECIMAL(38, 6)) AS avg_qty_dy, inv_qty_wk,
           CAST(wks_sply AS DECIMAL(38, 6)) AS wks_sply,
           (avg_qty_dy > 0 AND avg_qty_dy > inv_qty_wk) AS low_stock_flg_wk
    FROM measured
)
