-- One row per key of the department-to-region JSON object.
WITH m AS (SELECT CAST(json(content) AS JSON) AS j FROM region_map),
k AS (SELECT j, unnest(json_keys(j)) AS department_code FROM m)
SELECT department_code,
       json_extract_string(j, '$."' || department_code || '".code') AS region_code,
       json_extract_string(j, '$."' || department_code || '".name') AS region_name
FROM k
