-- Change digest of each distinct customer row.
SELECT DISTINCT customer_id, file_date,
       md5(coalesce(customer_city, '') || coalesce(customer_state, '') || coalesce(customer_zip_code_prefix, '')) AS row_hash
FROM shop_customers
