-- The one-row data profile over distinct customer-day-total triples.
WITH t AS (
    SELECT DISTINCT customer_id, CAST(timezone('UTC', order_date) AS DATE) AS day, Total
    FROM retail_orders
),
d AS (SELECT DISTINCT customer_id, day FROM t WHERE customer_id IS NOT NULL AND day IS NOT NULL),
f AS (
    SELECT t.*, (SELECT COUNT(*) FROM d WHERE d.customer_id = t.customer_id
                 AND d.day BETWEEN t.day + 1 AND t.day + 365) AS f
    FROM t
),
b AS (SELECT MAX(day) AS d1, MIN(day) AS d0 FROM t),
pc AS (SELECT customer_id, COUNT(*) AS n FROM t WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT
    (SELECT COUNT(*) FROM t) AS number_of_rows,
    (SELECT COUNT(DISTINCT customer_id) FROM t) AS number_of_customers,
    (SELECT COUNT(*) FROM t WHERE Total > 0) AS number_of_transactions,
    CAST((SELECT d1 - d0 FROM b) AS INTEGER) AS total_analysis_days,
    (SELECT COUNT(DISTINCT day) FROM t) AS number_of_days_with_data,
    (SELECT strftime(d1, '%Y-%m-%d') FROM b) AS max_transaction_date,
    (SELECT strftime(d0, '%Y-%m-%d') FROM b) AS min_transaction_date,
    round_even((SELECT AVG(CASE WHEN f > 0 THEN 1.0 ELSE 0.0 END) FROM f, b WHERE f.day <= b.d1 - 365), 2) AS lookahead_customer_return_rate,
    round_even((SELECT AVG(f) FROM f, b WHERE f.day <= b.d1 - 365), 2) AS lookahead_customer_mean_returns,
    round_even((SELECT AVG(f) FROM f, b WHERE f.day <= b.d1 - 365 AND f > 0), 2) AS lookahead_customer_conditional_mean_returns,
    round_even((SELECT AVG(Total) FROM t), 2) AS Total_mean,
    round_even((SELECT STDDEV_SAMP(Total) FROM t), 2) AS Total_std,
    round_even((SELECT MIN(Total) FROM t), 2) AS Total_min,
    round_even((SELECT quantile_cont(Total, 0.25) FROM t), 2) AS Total_25_quantile,
    round_even((SELECT quantile_cont(Total, 0.5) FROM t), 2) AS Total_50_quantile,
    round_even((SELECT quantile_cont(Total, 0.75) FROM t), 2) AS Total_75_quantile,
    round_even((SELECT MAX(Total) FROM t), 2) AS Total_max,
    round_even((SELECT AVG(n) FROM pc), 2) AS transactions_per_customer_mean,
    round_even((SELECT STDDEV_SAMP(n) FROM pc), 2) AS transactions_per_customer_std,
    round_even((SELECT CAST(MIN(n) AS DOUBLE) FROM pc), 2) AS transactions_per_customer_min,
    round_even((SELECT quantile_cont(n, 0.25) FROM pc), 2) AS transactions_per_customer_25_quantile,
    round_even((SELECT quantile_cont(n, 0.5) FROM pc), 2) AS transactions_per_customer_50_quantile,
    round_even((SELECT quantile_cont(n, 0.75) FROM pc), 2) AS transactions_per_customer_75_quantile,
    round_even((SELECT CAST(MAX(n) AS DOUBLE) FROM pc), 2) AS transactions_per_customer_max
