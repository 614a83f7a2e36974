-- Customer rows of the latest customer extract day against the versions built from earlier days.
WITH d AS (SELECT max(file_date) AS day FROM shop_customers),
hashed AS (
  SELECT DISTINCT customer_id, file_date,
         md5(coalesce(customer_city, '') || coalesce(customer_state, '') || coalesce(customer_zip_code_prefix, '')) AS row_hash
  FROM shop_customers
), cur AS (
  SELECT customer_id, arg_max(row_hash, file_date) AS cur_hash
  FROM hashed, d WHERE file_date < d.day GROUP BY customer_id
)
SELECT h.customer_id, h.row_hash,
       CASE WHEN cur_hash IS NULL THEN 'new' WHEN cur_hash = h.row_hash THEN 'unchanged' ELSE 'changed' END AS outcome
FROM hashed h, d LEFT JOIN cur ON h.customer_id = cur.customer_id
WHERE h.file_date = d.day
