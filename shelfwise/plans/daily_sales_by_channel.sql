-- Daily totals per channel and warehouse over countable lines.
WITH lines AS (
    SELECT 'catalog' AS channel, cs_warehouse_sk AS warehouse_sk, cs_item_sk AS item_sk,
           cs_sold_date_sk AS sold_date_sk, cs_quantity AS quantity,
           CAST(cs_sales_price * cs_quantity AS DECIMAL(38, 2)) AS sales_amt,
           CAST(cs_net_profit AS DECIMAL(38, 2)) AS net_profit
    FROM catalog_sales
    WHERE cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL
      AND cs_sold_date_sk IS NOT NULL AND cs_sold_date_sk >= 0
    UNION ALL
    SELECT 'web', ws_warehouse_sk, ws_item_sk, ws_sold_date_sk, ws_quantity,
           CAST(ws_sales_price * ws_quantity AS DECIMAL(38, 2)),
           CAST(ws_net_profit AS DECIMAL(38, 2))
    FROM web_sales
    WHERE ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL
      AND ws_sold_date_sk IS NOT NULL AND ws_sold_date_sk >= 0
)
SELECT channel, warehouse_sk, sold_date_sk, CAST(SUM(quantity) AS BIGINT) AS qty,
       CAST(SUM(sales_amt) AS DECIMAL(38, 2)) AS amount, CAST(SUM(net_profit) AS DECIMAL(38, 2)) AS profit,
       CAST(COUNT(*) AS BIGINT) AS lines
FROM lines GROUP BY channel, warehouse_sk, sold_date_sk
