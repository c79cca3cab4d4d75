-- Back-test of the stand-in over every TEST row; customers without orders spent 0.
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
o AS (
    SELECT CAST(customer_id AS VARCHAR) AS customer_id, CAST(timezone('UTC', order_date) AS DATE) AS day,
           COALESCE(CAST(Total AS DECIMAL(38,10)), 0) AS t
    FROM retail_orders WHERE customer_id IS NOT NULL
),
pairs AS (
    SELECT x.customer_id, x.window_date, any_value(COALESCE(x.sum_Total, 0)) AS predicted, COUNT(o.day) AS orders,
           CAST(COALESCE(SUM(o.t), 0) AS DOUBLE) AS actual
    FROM rt x LEFT JOIN o ON o.customer_id = x.customer_id AND o.day BETWEEN x.lookahead_start AND x.lookahead_stop
    WHERE x.predefined_split_column = 'TEST'
    GROUP BY x.customer_id, x.window_date
)
SELECT CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) FILTER (orders = 0) AS BIGINT) AS rows_without_orders,
       AVG(predicted - actual) AS mean_error, AVG(abs(predicted - actual)) AS mae,
       AVG(CASE WHEN actual <> 0 THEN abs(predicted - actual) / abs(actual) END) AS mape,
       sqrt(AVG((predicted - actual) ** 2)) AS rmse,
       CASE WHEN var_pop(actual) > 0 THEN 1 - SUM((predicted - actual) ** 2) / (var_pop(actual) * COUNT(*)) END AS r2
FROM pairs
