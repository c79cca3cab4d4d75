-- Stable hash bucket and split of every ordering customer.
WITH c AS (SELECT DISTINCT CAST(customer_id AS VARCHAR) AS customer_id FROM retail_orders WHERE customer_id IS NOT NULL),
b AS (SELECT customer_id, CAST(CAST(('0x' || substr(md5(customer_id), 1, 8)) AS BIGINT) % 100 AS INTEGER) AS hash_bucket FROM c)
SELECT customer_id, hash_bucket,
       CASE WHEN hash_bucket <= 15 THEN 'TEST' WHEN hash_bucket <= 30 THEN 'VALIDATE' ELSE 'TRAIN' END AS predefined_split_column
FROM b
