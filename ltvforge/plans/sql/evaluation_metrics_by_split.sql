-- Unrounded ranking and error metrics of the lookback-spend stand-in per split.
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
e AS (SELECT predefined_split_column AS s, customer_id, window_date, future_value AS y, COALESCE(sum_Total, 0) AS p FROM rt ),
r AS (
    SELECT *,
           row_number() OVER (PARTITION BY s ORDER BY p DESC, customer_id, window_date) AS rp,
           row_number() OVER (PARTITION BY s ORDER BY y DESC, customer_id, window_date) AS ry,
           rank() OVER (PARTITION BY s ORDER BY y) + (count(*) OVER (PARTITION BY s, y) - 1) / 2.0 AS ay,
           rank() OVER (PARTITION BY s ORDER BY p) + (count(*) OVER (PARTITION BY s, p) - 1) / 2.0 AS ap,
           count(*) OVER (PARTITION BY s) AS n
    FROM e
),
a AS (
    SELECT s, COUNT(*) AS rows, SUM(y) AS sy, SUM(y * rp) AS syrp, SUM(y * ry) AS syry,
           covar_pop(ay, ap) AS cov, stddev_pop(ay) AS say, stddev_pop(ap) AS sap,
           AVG(abs(y - p)) AS mae, AVG(y) AS my,
           SUM(CASE WHEN rp <= floor(n * 1 / 100.0) THEN y ELSE 0 END) AS t1,
           SUM(CASE WHEN rp <= floor(n * 5 / 100.0) THEN y ELSE 0 END) AS t5,
           SUM(CASE WHEN rp <= floor(n * 10 / 100.0) THEN y ELSE 0 END) AS t10
    FROM r GROUP BY s
),
g AS (
    SELECT *,
           (CASE WHEN sy <> 0 THEN ((rows + 1) * sy - syrp) / sy END - (rows + 1) / 2.0) / rows AS gp,
           (CASE WHEN sy <> 0 THEN ((rows + 1) * sy - syry) / sy END - (rows + 1) / 2.0) / rows AS gy
    FROM a
)
SELECT s AS predefined_split_column, CAST(rows AS BIGINT) AS rows,
       CASE WHEN say > 0 AND sap > 0 THEN cov / (say * sap) END AS spearman_correlation,
       CASE WHEN gy <> 0 THEN gp / gy END AS gini_normalized,
       CASE WHEN my <> 0 THEN mae / my END AS normalised_mae,
       CASE WHEN sy <> 0 THEN t1 / sy END AS top_1_percent_predicted_customers_value_share,
       CASE WHEN sy <> 0 THEN t5 / sy END AS top_5_percent_predicted_customers_value_share,
       CASE WHEN sy <> 0 THEN t10 / sy END AS top_10_percent_predicted_customers_value_share
FROM g
