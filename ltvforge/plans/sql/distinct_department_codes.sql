-- Distinct cleaned department codes with the region each maps to.
WITH m AS (SELECT CAST(json(content) AS JSON) AS j FROM region_map),
lookup AS (
    SELECT department_code, json_extract_string(j, '$."' || department_code || '".code') AS region_code
    FROM (SELECT j, unnest(json_keys(j)) AS department_code FROM m)
),
o AS (
    SELECT DISTINCT
           CASE WHEN shipping_address_dept IS NULL THEN NULL
                WHEN split_part(shipping_address_dept, '.', 1) = '0' THEN NULL
                WHEN split_part(shipping_address_dept, '.', 1) = 'FR75' THEN '75'
                ELSE split_part(shipping_address_dept, '.', 1) END AS dept
    FROM retail_orders
)
SELECT o.dept AS shipping_address_dept, l.region_code AS shipping_address_reg
FROM o LEFT JOIN lookup l
  ON l.department_code = CASE WHEN length(o.dept) < 2 THEN lpad(o.dept, 2, '0') ELSE o.dept END
