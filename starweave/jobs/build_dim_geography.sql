-- Zip prefixes with their most frequent city and state and their centre; keys are open.
WITH points AS (
  SELECT geolocation_zip_code_prefix AS zip, geolocation_city AS city, geolocation_state AS state,
         geolocation_lat AS lat, geolocation_lng AS lng FROM geolocation
  UNION ALL SELECT customer_zip_code_prefix, customer_city, customer_state, NULL, NULL FROM shop_customers
  UNION ALL SELECT seller_zip_code_prefix, NULL, NULL, NULL, NULL FROM sellers
), padded AS (
  SELECT CASE WHEN regexp_full_match(zip, '[0-9]{1,4}') THEN lpad(zip, 5, '0') ELSE zip END AS zip_code,
         lower(nfc_normalize(trim(city))) AS city, state, lat, lng
  FROM points WHERE zip IS NOT NULL
), usual AS (
  SELECT zip_code, city, state, row_number() OVER (PARTITION BY zip_code ORDER BY count(*) DESC, state, city) AS place
  FROM padded WHERE city IS NOT NULL GROUP BY 1, 2, 3
), centres AS (
  SELECT zip_code, avg(lat) AS latitude, avg(lng) AS longitude FROM padded GROUP BY 1
)
SELECT c.zip_code, u.city, u.state, latitude, longitude
FROM centres c LEFT JOIN usual u ON u.zip_code = c.zip_code AND place = 1
