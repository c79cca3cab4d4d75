-- Each customer's first order of each UTC day, the whole row with the lowest order number.
WITH d AS (SELECT DISTINCT * FROM retail_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
r AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, CAST(timezone('UTC', order_date) AS DATE) ORDER BY order_number) AS rn
    FROM d
)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
