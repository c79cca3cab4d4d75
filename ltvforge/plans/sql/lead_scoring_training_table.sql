-- Training rows anchored ten days after each account's sign-up, with hashed splits.
WITH tx AS (
    SELECT CAST(customer_id AS VARCHAR) AS customer_id,
           CAST(timezone('UTC', order_date) AS DATE) AS day,
           Total, CAST(promo_code_used AS INTEGER) AS promo, sales_channel,
           COALESCE(TRY_CAST(Total AS DECIMAL(38,10)), 0) AS v
    FROM retail_orders
),
bounds AS (SELECT MIN(day) AS d0, MAX(day) AS d1 FROM tx),
kept AS (
    SELECT DISTINCT CAST(a.customer_id AS VARCHAR) AS customer_id,
           CAST(CAST(timezone('UTC', a.created_at) AS DATE) + 10 AS DATE) AS w
    FROM customer_accounts a, bounds b
    WHERE CAST(timezone('UTC', a.created_at) AS DATE) + 10 BETWEEN b.d0 + 365 AND b.d1 - 365
),
feats AS (
    SELECT k.customer_id, k.w,
           COUNT(*) AS count_transactions, MAX(t.day) AS last_day, MIN(t.day) AS first_day,
           CAST(SUM(CAST(t.Total AS DECIMAL(38,10))) AS DOUBLE) / COUNT(t.Total) AS avg_Total, MAX(t.Total) AS max_Total, MIN(t.Total) AS min_Total, CAST(SUM(CAST(t.Total AS DECIMAL(38,10))) AS DOUBLE) AS sum_Total,
           AVG(t.promo) AS avg_promo_code_used, MAX(t.promo) AS max_promo_code_used,
           MIN(t.promo) AS min_promo_code_used, SUM(t.promo) AS sum_promo_code_used,
           list_distinct(list(t.sales_channel)) AS channels
    FROM kept k JOIN tx t ON t.customer_id = k.customer_id AND t.day BETWEEN k.w - 365 AND k.w
    GROUP BY k.customer_id, k.w
),
labels AS (
    SELECT k.customer_id, k.w, SUM(t.v) AS fv
    FROM kept k JOIN tx t ON t.customer_id = k.customer_id AND t.day BETWEEN k.w + 1 AND k.w + 365
    GROUP BY k.customer_id, k.w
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
       f.avg_Total, f.max_Total, f.min_Total, f.sum_Total,
       f.avg_promo_code_used, f.max_promo_code_used, f.min_promo_code_used,
       CAST(f.sum_promo_code_used AS BIGINT) AS sum_promo_code_used,
       CAST(len(f.channels) AS BIGINT) AS n_distinct_sales_channel,
       CASE WHEN len(f.channels) > 0 THEN trim(array_to_string(list_sort(f.channels), ' ')) END AS unique_list_sales_channel
FROM feats f LEFT JOIN labels l ON l.customer_id = f.customer_id AND l.w = f.w
