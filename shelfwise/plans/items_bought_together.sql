-- For each item the ten other items that share most orders with it.
WITH lines AS (
    SELECT 'catalog' AS channel, cs_order_number AS order_number, cs_item_sk AS item_sk
    FROM catalog_sales
    WHERE cs_quantity IS NOT NULL AND cs_sales_price IS NOT NULL AND cs_sold_date_sk >= 0 AND cs_quantity > 0
    UNION ALL
    SELECT 'web' AS channel, ws_order_number AS order_number, ws_item_sk AS item_sk
    FROM web_sales
    WHERE ws_quantity IS NOT NULL AND ws_sales_price IS NOT NULL AND ws_sold_date_sk >= 0 AND ws_quantity > 0
),
baskets AS (SELECT DISTINCT * FROM lines),
held AS (SELECT item_sk, COUNT(*) AS orders FROM baskets GROUP BY item_sk),
pairs AS (
    SELECT a.item_sk, b.item_sk AS other_item_sk, COUNT(*) AS orders_both
    FROM baskets a JOIN baskets b ON a.channel = b.channel AND a.order_number = b.order_number AND a.item_sk <> b.item_sk
    GROUP BY ALL
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY item_sk ORDER BY orders_both DESC, other_item_sk) AS rank FROM pairs
)
SELECT r.item_sk, r.other_item_sk, CAST(r.rank AS INTEGER) AS rank, r.orders_both, i.orders AS orders_item,
       r.orders_both / i.orders AS confidence,
       (r.orders_both / i.orders) / (o.orders / (SELECT COUNT(DISTINCT (channel, order_number)) FROM baskets)) AS lift
FROM ranked r JOIN held i ON i.item_sk = r.item_sk JOIN held o ON o.item_sk = r.other_item_sk
WHERE r.rank <= 10
