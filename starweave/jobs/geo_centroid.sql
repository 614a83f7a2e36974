-- Mean coordinates per zip prefix, every point counted.
SELECT geolocation_zip_code_prefix AS zip_code_prefix,
       avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng, CAST(count(*) AS BIGINT) AS points
FROM geolocation GROUP BY geolocation_zip_code_prefix
