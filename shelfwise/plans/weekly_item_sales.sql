-- Catalog-only weekly metrics per item and calendar week (all warehouses),
-- the daily average rounded half up to six places.
WITH lines AS (
    SELECT cs_item_sk AS item_sk, cs_sold_date_sk AS sold_date_sk, cs_quantity AS quantity,
           CAST(cs_sales_price * cs_quantity AS DECIMAL(38, 2)) AS sales_amt, cs_net_profit AS net_profit
    FROM catalog_sales
    WHERE cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL
      AND cs_sold_date_sk IS NOT NULL AND cs_sold_date_sk >= 0
),
weekly AS (
    SELECT c.yr_num AS sold_yr_num, c.wk_num AS sold_wk_num, l.item_sk,
           CAST(SUM(l.quantity) AS BIGINT) AS sum_qty_wk,
           CAST(SUM(l.sales_amt) AS DECIMAL(38, 2)) AS sum_amt_wk,
           CAST(SUM(l.net_profit) AS DECIMAL(38, 2)) AS sum_profit_wk
    FROM lines l JOIN date_dim c ON c.d_date_sk = l.sold_date_sk
    GROUP BY c.yr_num, c.wk_num, l.item_sk
)
SELECT *,
       CAST(CAST(sign(sum_qty_wk) * ((2 * abs(CAST(sum_qty_wk AS HUGEINT)) * 1000000 + 7) // 14) AS DECIMAL(38, 0))
            * CAST(0.000001 AS DECIMAL(38, 6)) AS DECIMAL(38, 6)) AS avg_qty_dy
FROM weekly
