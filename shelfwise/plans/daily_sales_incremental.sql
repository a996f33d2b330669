-- Daily fact as day-by-day refreshes leave it: before the run of load day L the
-- mark is the greatest countable sale day loaded on earlier days, and a line is
-- counted only when that mark is NULL or not after its sale day.
WITH lines AS (
    SELECT 'catalog' AS channel, cs_warehouse_sk AS warehouse_sk, cs_item_sk AS item_sk,
           cs_sold_date_sk AS sold_date_sk, cs_quantity AS quantity,
           CAST(cs_sales_price * cs_quantity AS DECIMAL(38, 2)) AS sales_amt,
           cs_net_profit AS net_profit, CAST(cs_load_ts AS DATE) AS load_date
    FROM catalog_sales
    WHERE cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL
      AND cs_sold_date_sk IS NOT NULL AND cs_sold_date_sk >= 0
    UNION ALL
    SELECT 'web', ws_warehouse_sk, ws_item_sk, ws_sold_date_sk, ws_quantity,
           CAST(ws_sales_price * ws_quantity AS DECIMAL(38, 2)), ws_net_profit,
           CAST(ws_load_ts AS DATE)
    FROM web_sales
    WHERE ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL
      AND ws_sold_date_sk IS NOT NULL AND ws_sold_date_sk >= 0
),
marks AS (
    SELECT load_date,
           MAX(day_max) OVER (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before
    FROM (SELECT load_date, MAX(sold_date_sk) AS day_max FROM lines GROUP BY load_date)
),
tagged AS (
    SELECT l.*, m.mark_before FROM lines l JOIN marks m USING (load_date)
),
counted AS (
    SELECT * FROM tagged WHERE mark_before IS NULL OR sold_date_sk >= mark_before
)
SELECT d.warehouse_sk, d.item_sk, d.sold_date_sk,
       c.wk_num AS sold_wk_num, c.yr_num AS sold_yr_num,
       d.daily_qty, d.daily_sales_amt, d.daily_net_profit
FROM (
    SELECT warehouse_sk, item_sk, sold_date_sk,
           CAST(SUM(quantity) AS BIGINT) AS daily_qty,
           CAST(SUM(sales_amt) AS DECIMAL(38, 2)) AS daily_sales_amt,
           CAST(SUM(net_profit) AS DECIMAL(38, 2)) AS daily_net_profit
    FROM counted
    GROUP BY warehouse_sk, item_sk, sold_date_sk
) d
LEFT JOIN date_dim c ON c.d_date_sk = d.sold_date_sk
