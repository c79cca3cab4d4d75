-- Anchor days with a full 365-day lookback and lookahead inside the orders.
WITH bounds AS (
    SELECT MIN(CAST(timezone('UTC', order_date) AS DATE)) + 365 AS lo,
           MAX(CAST(timezone('UTC', order_date) AS DATE)) - 365 AS hi
    FROM retail_orders
)
SELECT CAST(g AS DATE) AS window_date
FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(g)
