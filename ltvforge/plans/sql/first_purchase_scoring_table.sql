-- New customers' features at their first purchase day, without labels or split.
WITH tx AS (
    SELECT CAST(customer_id AS VARCHAR) AS customer_id,
           CAST(timezone('UTC', order_date) AS DATE) AS day,
           Total, CAST(promo_code_used AS INTEGER) AS promo, sales_channel
    FROM retail_orders
),
bounds AS (SELECT MIN(day) AS d0 FROM tx),
anchors AS (
    SELECT customer_id, MIN(day) AS w FROM tx
    WHERE customer_id IS NOT NULL AND day IS NOT NULL GROUP BY customer_id
),
kept AS (SELECT a.* FROM anchors a, bounds b WHERE a.w >= b.d0 + 365),
feats AS (
    SELECT k.customer_id, k.w,
           COUNT(*) AS count_transactions, MAX(t.day) AS last_day, MIN(t.day) AS first_day,
           CAST(SUM(CAST(t.Total AS DECIMAL(38,10))) AS DOUBLE) / COUNT(t.Total) AS avg_Total, MAX(t.Total) AS max_Total, MIN(t.Total) AS min_Total, CAST(SUM(CAST(t.Total AS DECIMAL(38,10))) AS DOUBLE) AS sum_Total,
           AVG(t.promo) AS avg_promo_code_used, MAX(t.promo) AS max_promo_code_used,
           MIN(t.promo) AS min_promo_code_used, SUM(t.promo) AS sum_promo_code_used,
           list_distinct(list(t.sales_channel)) AS channels
    FROM kept k JOIN tx t ON t.customer_id = k.customer_id AND t.day BETWEEN k.w - 365 AND k.w
    GROUP BY k.customer_id, k.w
)
SELECT f.customer_id,
       f.w AS window_date,
       CAST(f.w - 365 AS DATE) AS lookback_start,
       CAST(f.w + 1 AS DATE) AS lookahead_start,
       CAST(f.w + 365 AS DATE) AS lookahead_stop,
       CAST(f.w - f.last_day AS INTEGER) AS days_since_last_transaction,
       CAST(f.w - f.first_day AS INTEGER) AS days_since_first_transaction,
       CAST(f.count_transactions AS BIGINT) AS count_transactions,
       f.avg_Total, f.max_Total, f.min_Total, f.sum_Total,
       f.avg_promo_code_used, f.max_promo_code_used, f.min_promo_code_used,
       CAST(f.sum_promo_code_used AS BIGINT) AS sum_promo_code_used,
       CAST(len(f.channels) AS BIGINT) AS n_distinct_sales_channel,
       CASE WHEN len(f.channels) > 0 THEN trim(array_to_string(list_sort(f.channels), ' ')) END AS unique_list_sales_channel
FROM feats f
