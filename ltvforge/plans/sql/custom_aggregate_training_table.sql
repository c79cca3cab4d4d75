-- Daily training rows with means, counts and standard deviations, written as plain range joins.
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
           AVG(t.Total) AS avg_Total, COUNT(t.Total) AS count_Total,
           CASE WHEN COUNT(t.Total) > 1 THEN CASE WHEN MIN(t.Total) = MAX(t.Total) THEN 0 ELSE stddev_samp(t.Total) END END AS stddev_Total,
           AVG(t.promo) AS avg_promo_code_used, COUNT(t.promo) AS count_promo_code_used,
           CASE WHEN COUNT(t.promo) > 1 THEN CASE WHEN MIN(t.promo) = MAX(t.promo) THEN 0 ELSE stddev_samp(t.promo) END END AS stddev_promo_code_used,
           list_distinct(list(t.sales_channel)) AS channels
    FROM spine s JOIN tx t ON t.day BETWEEN s.w - 365 AND s.w
    WHERE t.customer_id IS NOT NULL
    GROUP BY t.customer_id, s.w
),
labels AS (
    SELECT f.customer_id, f.w, SUM(t.v) AS fv
    FROM feats f JOIN tx t ON t.customer_id = f.customer_id AND t.day BETWEEN f.w + 1 AND f.w + 365
    GROUP BY f.customer_id, f.w
)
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
       f.avg_Total, f.count_Total, f.stddev_Total,
       f.avg_promo_code_used, f.count_promo_code_used, f.stddev_promo_code_used,
       CAST(len(f.channels) AS BIGINT) AS n_distinct_sales_channel
FROM feats f LEFT JOIN labels l ON l.customer_id = f.customer_id AND l.w = f.w
