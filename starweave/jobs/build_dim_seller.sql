-- Seller dimension: first attributes per seller, keys in (first day, seller_id) order.
WITH first_rows AS (
  SELECT seller_id, file_date, seller_city, seller_state, seller_zip_code_prefix,
         row_number() OVER (PARTITION BY seller_id ORDER BY file_date, seller_city, seller_state, seller_zip_code_prefix) AS rn
  FROM sellers
)
SELECT CAST(row_number() OVER (ORDER BY file_date, seller_id) AS INTEGER) AS seller_key,
       seller_id, seller_city, seller_state, seller_zip_code_prefix AS seller_zip_code
FROM first_rows WHERE rn = 1
