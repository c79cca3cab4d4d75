-- First order per customer-day, then daily rows with zero lookback, averages and lists only.
WITH ranked AS (
    SELECT *, CAST(timezone('UTC', order_date) AS DATE) AS day,
           row_number() OVER (PARTITION BY customer_id, CAST(timezone('UTC', order_date) AS DATE) ORDER BY order_number) AS rn
    FROM retail_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
tx AS (
    SELECT CAST(customer_id AS VARCHAR) AS customer_id, day, Total, sales_channel, COALESCE(TRY_CAST(Total AS DECIMAL(38,10)), 0) AS v
    FROM ranked WHERE rn = 1
),
bounds AS (SELECT MIN(day) AS lo, MAX(day) - 365 AS hi FROM tx),
anchors AS (SELECT t.* FROM tx t, bounds b WHERE t.day BETWEEN b.lo AND b.hi),
labels AS (
    SELECT a.customer_id, a.day AS w, SUM(t.v) AS fv
    FROM anchors a JOIN tx t ON t.customer_id = a.customer_id AND t.day BETWEEN a.day + 1 AND a.day + 365
    GROUP BY a.customer_id, a.day
)
SELECT a.customer_id,
       a.day AS window_date,
       a.day AS lookback_start,
       CAST(a.day + 1 AS DATE) AS lookahead_start,
       CAST(a.day + 365 AS DATE) AS lookahead_stop,
       CAST(COALESCE(l.fv, 0) AS DOUBLE) AS future_value,
       CAST(CASE WHEN COALESCE(l.fv, 0) > 1 THEN 1 ELSE 0 END AS INTEGER) AS future_value_classification,
       CASE WHEN CAST(('0x' || substr(md5(a.customer_id), 1, 8)) AS BIGINT) % 100 <= 15 THEN 'TEST'
            WHEN CAST(('0x' || substr(md5(a.customer_id), 1, 8)) AS BIGINT) % 100 <= 30 THEN 'VALIDATE'
            ELSE 'TRAIN' END AS predefined_split_column,
       CAST(CAST(a.Total AS DECIMAL(38,10)) AS DOUBLE) AS avg_Total,
       trim(a.sales_channel) AS unique_list_sales_channel
FROM anchors a LEFT JOIN labels l ON l.customer_id = a.customer_id AND l.w = a.day
