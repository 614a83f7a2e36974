-- Type 2 product dimension: translated category; category, weight and length tracked.
WITH rows AS (
  SELECT DISTINCT p.product_id, p.file_date,
         coalesce(t.product_category_name_english, p.product_category_name) AS product_category,
         p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
  FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
), hashed AS (
  SELECT *, md5(coalesce(product_category, '') || coalesce(CAST(product_weight_g AS VARCHAR), '')
                || coalesce(CAST(product_length_cm AS VARCHAR), '')) AS row_hash
  FROM rows
), marked AS (
  SELECT *, lag(row_hash) OVER (PARTITION BY product_id ORDER BY file_date, row_hash) AS prev FROM hashed
), versions AS (
  SELECT *, lead(file_date) OVER (PARTITION BY product_id ORDER BY file_date, row_hash) AS next_start
  FROM marked WHERE prev IS NULL OR prev <> row_hash
)
SELECT CAST(row_number() OVER (ORDER BY file_date, product_id, row_hash) AS INTEGER) AS product_key,
       product_id, product_category,
       CAST(NULL AS SMALLINT) AS product_name_length, CAST(NULL AS INTEGER) AS product_description_len,
       CAST(NULL AS SMALLINT) AS product_photos_qty,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm,
       file_date AS effective_date,
       coalesce(CAST(next_start - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS expiry_date,
       next_start IS NULL AS is_current,
       row_hash
FROM versions
