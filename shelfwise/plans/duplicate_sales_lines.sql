-- Extra copies of exactly repeated lines per channel and load day.
SELECT channel, load_day, CAST(SUM(n - 1) AS BIGINT) AS extra_copies
FROM (
    SELECT 'catalog' AS channel, CAST(cs_load_ts AS DATE) AS load_day, COUNT(*) AS n
    FROM catalog_sales
    GROUP BY cs_order_number, cs_sold_date_sk, cs_bill_customer_sk, cs_item_sk, cs_warehouse_sk, cs_quantity, cs_list_price, cs_sales_price, cs_net_profit, cs_load_ts
    UNION ALL
    SELECT 'web', CAST(ws_load_ts AS DATE), COUNT(*)
    FROM web_sales
    GROUP BY ws_order_number, ws_sold_date_sk, ws_bill_customer_sk, ws_item_sk, ws_warehouse_sk, ws_quantity, ws_list_price, ws_sales_price, ws_net_profit, ws_load_ts
) g
WHERE n > 1
GROUP BY channel, load_day
