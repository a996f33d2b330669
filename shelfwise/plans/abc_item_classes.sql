-- Items per year classed A (cumulative amount share <= 0.8), B (<= 0.95) or C.
WITH daily AS (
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
),
yearly AS (
    SELECT sold_yr_num, item_sk, CAST(SUM(daily_qty) AS BIGINT) AS qty,
           CAST(SUM(daily_sales_amt) AS DECIMAL(38, 2)) AS amount,
           CAST(SUM(daily_net_profit) AS DECIMAL(38, 2)) AS profit
    FROM daily WHERE sold_yr_num IS NOT NULL
    GROUP BY sold_yr_num, item_sk
),
shares AS (
    SELECT sold_yr_num, item_sk, amount,
           CAST(SUM(amount) OVER (PARTITION BY sold_yr_num ORDER BY amount DESC, item_sk ASC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           / NULLIF(CAST(SUM(amount) OVER (PARTITION BY sold_yr_num) AS DOUBLE), 0) AS cum_share
    FROM yearly
)
SELECT *, CASE WHEN cum_share <= 0.8 THEN 'A' WHEN cum_share <= 0.95 THEN 'B' ELSE 'C' END AS abc
FROM shares
