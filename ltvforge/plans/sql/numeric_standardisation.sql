-- TRAIN mean and population standard deviation of each numeric feature.
WITH tx AS (
    SELECT CAST(customer_id AS VARCHAR) AS customer_id,
           CAST(timezone('UTC', order_date) AS DATE) AS day,
           Total, CAST(promo_code_used AS INTEGER) AS promo, sales_channel,
           COALESCE(TRY_CAST(Total AS DECIMAL(38,10)), 0) AS v
    FROM retail_orders
),
bounds AS (SELECT MIN(day) + 365 AS lo, MAX(day) - 365 AS hi FROM tx),
spine AS (
    SELECT CAST(g AS DATE) AS w
    FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(g)
),
feats AS (
    SELECT t.customer_id, s.w,
           COUNT(*) AS count_transactions, MAX(t.day) AS last_day, MIN(t.day) AS first_day,
           CAST(SUM(CAST(t.Total AS DECIMAL(38,10))) AS DOUBLE) / COUNT(t.Total) AS avg_Total, MAX(t.Total) AS max_Total, MIN(t.Total) AS min_Total, CAST(SUM(CAST(t.Total AS DECIMAL(38,10))) AS DOUBLE) AS sum_Total,
           AVG(t.promo) AS avg_promo_code_used, MAX(t.promo) AS max_promo_code_used,
           MIN(t.promo) AS min_promo_code_used, SUM(t.promo) AS sum_promo_code_used,
           list_distinct(list(t.sales_channel)) AS channels
    FROM spine s JOIN tx t ON t.day BETWEEN s.w - 365 AND s.w
    WHERE t.customer_id IS NOT NULL
    GROUP BY t.customer_id, s.w
),
labels AS (
    SELECT f.customer_id, f.w, SUM(t.v) AS fv
    FROM feats f JOIN tx t ON t.customer_id = f.customer_id AND t.day BETWEEN f.w + 1 AND f.w + 365
    GROUP BY f.customer_id, f.w
),
rt AS (
SELECT f.customer_id,
       f.w AS window_date,
       CAST(f.w - 365 AS DATE) AS lookback_start,
       CAST(f.w + 1 AS DATE) AS lookahead_start,
       CAST(f.w + 365 AS DATE) AS lookahead_stop,
       CAST(COALESCE(l.fv, 0) AS DOUBLE) AS future_value,
       CAST(CASE WHEN COALESCE(l.fv, 0) > 1 THEN 1 ELSE 0 END AS INTEGER) AS future_value_classification,
       CASE WHEN CAST(('0x' || substr(md5(f.customer_id), 1, 8)) AS BIGINT) % 100 <= 15 THEN 'TEST'
            WHEN CAST(('0x' || substr(md5(f.customer_id), 1, 8)) AS BIGINT) % 100 <= 30 THEN 'VALIDATE'
            ELSE 'TRAIN' END AS predefined_split_column,
       CAST(f.w - f.last_day AS INTEGER) AS days_since_last_transaction,
       CAST(f.w - f.first_day AS INTEGER) AS days_since_first_transaction,
       CAST(f.count_transactions AS BIGINT) AS count_transactions,
       f.avg_Total, f.max_Total, f.min_Total, f.sum_Total,
       f.avg_promo_code_used, f.max_promo_code_used, f.min_promo_code_used,
       CAST(f.sum_promo_code_used AS BIGINT) AS sum_promo_code_used,
       CAST(len(f.channels) AS BIGINT) AS n_distinct_sales_channel,
       CASE WHEN len(f.channels) > 0 THEN trim(array_to_string(list_sort(f.channels), ' ')) END AS unique_list_sales_channel
FROM feats f LEFT JOIN labels l ON l.customer_id = f.customer_id AND l.w = f.w
),
tr AS (SELECT * FROM rt WHERE predefined_split_column = 'TRAIN'),
s AS (
SELECT 'days_since_last_transaction' AS feature, CAST(COUNT(days_since_last_transaction) AS BIGINT) AS rows, AVG(CAST(days_since_last_transaction AS DOUBLE)) AS mean, stddev_pop(CAST(days_since_last_transaction AS DOUBLE)) AS std FROM tr
UNION ALL
SELECT 'days_since_first_transaction' AS feature, CAST(COUNT(days_since_first_transaction) AS BIGINT) AS rows, AVG(CAST(days_since_first_transaction AS DOUBLE)) AS mean, stddev_pop(CAST(days_since_first_transaction AS DOUBLE)) AS std FROM tr
UNION ALL
SELECT 'count_transactions' AS feature, CAST(COUNT(count_transactions) AS BIGINT) AS rows, AVG(CAST(count_transactions AS DOUBLE)) AS mean, stddev_pop(CAST(count_transactions AS DOUBLE)) AS std FROM tr
UNION ALL
SELECT 'avg_Total' AS feature, CAST(COUNT(avg_Total) AS BIGINT) AS rows, AVG(CAST(avg_Total AS DOUBLE)) AS mean, stddev_pop(CAST(avg_Total AS DOUBLE)) AS std FROM tr
UNION ALL
SELECT 'max_Total' AS feature, CAST(COUNT(max_Total) AS BIGINT) AS rows, AVG(CAST(max_Total AS DOUBLE)) AS mean, stddev_pop(CAST(max_Total AS DOUBLE)) AS std FROM tr
UNION ALL
SELECT 'min_Total' AS feature, CAST(COUNT(min_Total) AS BIGINT) AS rows, AVG(CAST(min_Total AS DOUBLE)) AS mean, stddev_pop(CAST(min_Total AS DOUBLE)) AS std FROM tr
UNION ALL
SELECT 'sum_Total' AS feature, CAST(COUNT(sum_Total) AS BIGINT) AS rows, AVG(CAST(sum_Total AS DOUBLE)) AS mean, stddev_pop(CAST(sum_Total AS DOUBLE)) AS std FROM tr
UNION ALL
SELECT 'avg_promo_code_used' AS feature, CAST(COUNT(avg_promo_code_used) AS BIGINT) AS rows, AVG(CAST(avg_promo_code_used AS DOUBLE)) AS mean, stddev_pop(CAST(avg_promo_code_used AS DOUBLE)) AS std FROM tr
UNION ALL
SELECT 'max_promo_code_used' AS feature, CAST(COUNT(max_promo_code_used) AS BIGINT) AS rows, AVG(CAST(max_promo_code_used AS DOUBLE)) AS mean, stddev_pop(CAST(max_promo_code_used AS DOUBLE)) AS std FROM tr
UNION ALL
SELECT 'min_promo_code_used' AS feature, CAST(COUNT(min_promo_code_used) AS BIGINT) AS rows, AVG(CAST(min_promo_code_used AS DOUBLE)) AS mean, stddev_pop(CAST(min_promo_code_used AS DOUBLE)) AS std FROM tr
UNION ALL
SELECT 'sum_promo_code_used' AS feature, CAST(COUNT(sum_promo_code_used) AS BIGINT) AS rows, AVG(CAST(sum_promo_code_used AS DOUBLE)) AS mean, stddev_pop(CAST(sum_promo_code_used AS DOUBLE)) AS std FROM tr
UNION ALL
SELECT 'n_distinct_sales_channel' AS feature, CAST(COUNT(n_distinct_sales_channel) AS BIGINT) AS rows, AVG(CAST(n_distinct_sales_channel AS DOUBLE)) AS mean, stddev_pop(CAST(n_distinct_sales_channel AS DOUBLE)) AS std FROM tr
)
SELECT feature, rows, mean, std, CASE WHEN std = 0 THEN 1.0 ELSE std END AS scale FROM s
