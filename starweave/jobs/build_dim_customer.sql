-- Type 2 customer dimension: a row whose hash differs from the previous row starts a version.
WITH rows AS (
  SELECT DISTINCT customer_id, file_date, customer_city, customer_state, customer_zip_code_prefix AS customer_zip_code
  FROM shop_customers
), hashed AS (
  SELECT *, md5(coalesce(customer_city, '') || coalesce(customer_state, '') || coalesce(customer_zip_code, '')) AS row_hash
  FROM rows
), marked AS (
  SELECT *, lag(row_hash) OVER (PARTITION BY customer_id ORDER BY file_date, row_hash) AS prev FROM hashed
), versions AS (
  SELECT *, lead(file_date) OVER (PARTITION BY customer_id ORDER BY file_date, row_hash) AS next_start
  FROM marked WHERE prev IS NULL OR prev <> row_hash
), centroids AS (
  SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM geolocation GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY file_date, customer_id, row_hash) AS INTEGER) AS customer_key,
       customer_id, customer_city, customer_state, customer_zip_code,
       -- the mean's shortest decimal form, rounded half away from zero to 6 places
       CAST(round(CAST(CAST(lat AS VARCHAR) AS DECIMAL(38,15)), 6) AS DECIMAL(9,6)) AS latitude,
       CAST(round(CAST(CAST(lng AS VARCHAR) AS DECIMAL(38,15)), 6) AS DECIMAL(9,6)) AS longitude,
       file_date AS effective_date,
       coalesce(CAST(next_start - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS expiry_date,
       next_start IS NULL AS is_current,
       row_hash
FROM versions LEFT JOIN centroids ON customer_zip_code = zip
