-- Customers and spend per month of first purchase and months since.
WITH lines AS (
    SELECT cs_bill_customer_sk AS bill_customer_sk, cs_sold_date_sk AS sold_date_sk, CAST(cs_sales_price * cs_quantity AS DECIMAL(38, 2)) AS sales_amt
    FROM catalog_sales
    WHERE cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL AND cs_sold_date_sk >= 0 AND cs_quantity > 0 AND cs_bill_customer_sk IS NOT NULL
    UNION ALL
    SELECT ws_bill_customer_sk AS bill_customer_sk, ws_sold_date_sk AS sold_date_sk, CAST(ws_sales_price * ws_quantity AS DECIMAL(38, 2)) AS sales_amt
    FROM web_sales
    WHERE ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL AND ws_sold_date_sk >= 0 AND ws_quantity > 0 AND ws_bill_customer_sk IS NOT NULL
),
bought AS (
    SELECT bill_customer_sk, make_date(d_year, d_moy, 1) AS month, sales_amt FROM lines JOIN date_dim ON d_date_sk = sold_date_sk
),
cohorts AS (SELECT bill_customer_sk, MIN(month) AS cohort FROM bought GROUP BY bill_customer_sk),
sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT year(cohort) AS cohort_year, month(cohort) AS cohort_month, date_diff('month', cohort, month) AS months_since,
       COUNT(DISTINCT bill_customer_sk) AS customers, ANY_VALUE(cohort_size) AS cohort_size,
       COUNT(DISTINCT bill_customer_sk) / ANY_VALUE(cohort_size) AS retention, CAST(SUM(sales_amt) AS DECIMAL(38, 2)) AS amount
FROM bought JOIN cohorts USING (bill_customer_sk) JOIN sizes USING (cohort)
GROUP BY cohort, month
