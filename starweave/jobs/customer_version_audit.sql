-- Customers with more than one dimension version.
-- uses: build_dim_customer
SELECT customer_id, CAST(count(*) AS BIGINT) AS versions, min(effective_date) AS first_seen, max(effective_date) AS last_changed
FROM build_dim_customer GROUP BY customer_id HAVING count(*) > 1
