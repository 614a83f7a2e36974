-- Customer attributes as valid on 2018-01-01.
-- uses: build_dim_customer
SELECT customer_id, customer_city, customer_state, customer_zip_code, latitude, longitude, effective_date
FROM build_dim_customer
WHERE effective_date <= DATE '2018-01-01' AND DATE '2018-01-01' <= expiry_date
