-- Distinct customer rows with the centroid of their zip prefix (NULL when none).
WITH c AS (
  SELECT DISTINCT customer_id, customer_city, customer_state, customer_zip_code_prefix FROM shop_customers
), g AS (
  SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM geolocation GROUP BY 1
)
SELECT customer_id, customer_city, customer_state, customer_zip_code_prefix, lat, lng
FROM c LEFT JOIN g ON c.customer_zip_code_prefix = g.zip
