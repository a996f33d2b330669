-- Lines the daily fact leaves out, by the first reason that applies.
WITH lines AS (
    SELECT 'catalog' AS channel, cs_sold_date_sk AS d, cs_quantity AS q, cs_sales_price AS p FROM catalog_sales
    UNION ALL
    SELECT 'web', ws_sold_date_sk, ws_quantity, ws_sales_price FROM web_sales
),
reasons AS (
    SELECT channel, d,
           CASE WHEN d IS NULL OR d < 0 THEN 'no_date' WHEN q IS NULL THEN 'no_quantity'
                WHEN p IS NULL THEN 'no_price' END AS reason
    FROM lines
)
SELECT channel, reason, CASE WHEN reason <> 'no_date' THEN d END AS sold_date_sk, CAST(COUNT(*) AS BIGINT) AS lines
FROM reasons WHERE reason IS NOT NULL
GROUP BY channel, reason, CASE WHEN reason <> 'no_date' THEN d END
