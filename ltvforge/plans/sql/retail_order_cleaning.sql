-- The order export with normalised names, rebuilt value, cleaned department codes and regions.
WITH m AS (SELECT CAST(json(content) AS JSON) AS j FROM region_map),
lookup AS (
    SELECT department_code, json_extract_string(j, '$."' || department_code || '".code') AS region_code
    FROM (SELECT j, unnest(json_keys(j)) AS department_code FROM m)
),
o AS (
    SELECT *,
           CASE WHEN shipping_address_dept IS NULL THEN NULL
                WHEN split_part(shipping_address_dept, '.', 1) = '0' THEN NULL
                WHEN split_part(shipping_address_dept, '.', 1) = 'FR75' THEN '75'
                ELSE split_part(shipping_address_dept, '.', 1) END AS dept
    FROM retail_orders
)
SELECT order_number, customer_id, order_date, CAST(order_index AS VARCHAR) AS order_index,
       COALESCE(Cat1, 0) AS value_cat1, COALESCE(Cat2, 0) AS value_cat2, COALESCE(Cat3, 0) AS value_cat3,
       COALESCE(Cat4, 0) AS value_cat4, COALESCE(Cat5, 0) AS value_cat5, COALESCE(Cat6, 0) AS value_cat6,
       COALESCE(Uncategorized, 0) AS value_uncategorized,
       COALESCE(Cat1, 0) + COALESCE(Cat2, 0) + COALESCE(Cat3, 0) + COALESCE(Cat4, 0) + COALESCE(Cat5, 0)
         + COALESCE(Cat6, 0) + COALESCE(Uncategorized, 0) AS value,
       days_to_next_order, shipping_address_zip, o.dept AS shipping_address_dept, promo_code_used,
       sales_channel, gift_message, recorded_at, l.region_code AS shipping_address_reg
FROM o LEFT JOIN lookup l
  ON l.department_code = CASE WHEN length(o.dept) < 2 THEN lpad(o.dept, 2, '0') ELSE o.dept END
