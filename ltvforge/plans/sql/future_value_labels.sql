-- Future value and label for every ordering customer on every spine day.
WITH tx AS (
    SELECT CAST(customer_id AS VARCHAR) AS customer_id,
           CAST(timezone('UTC', order_date) AS DATE) AS day, COALESCE(TRY_CAST(Total AS DECIMAL(38,10)), 0) AS v
    FROM retail_orders
),
bounds AS (SELECT MIN(day) + 365 AS lo, MAX(day) - 365 AS hi FROM tx),
spine AS (
    SELECT CAST(g AS DATE) AS w
    FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(g)
),
customers AS (SELECT DISTINCT customer_id FROM tx WHERE customer_id IS NOT NULL),
grid AS (SELECT c.customer_id, s.w FROM customers c, spine s),
labels AS (
    SELECT g.customer_id, g.w, SUM(t.v) AS fv
    FROM grid g JOIN tx t ON t.customer_id = g.customer_id AND t.day BETWEEN g.w + 1 AND g.w + 365
    GROUP BY g.customer_id, g.w
)
SELECT g.customer_id, g.w AS window_date,
       CAST(g.w + 1 AS DATE) AS lookahead_start, CAST(g.w + 365 AS DATE) AS lookahead_stop,
       CAST(COALESCE(l.fv, 0) AS DOUBLE) AS future_value,
       CAST(CASE WHEN COALESCE(l.fv, 0) > 1 THEN 1 ELSE 0 END AS INTEGER) AS future_value_classification
FROM grid g LEFT JOIN labels l ON l.customer_id = g.customer_id AND l.w = g.w
