-- Delivered revenue per customer state on current customer versions.
-- uses: build_fact_orders, build_dim_customer
SELECT customer_state, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT f.customer_key) AS BIGINT) AS unique_customers,
       CAST(sum(price) AS DECIMAL(20,2)) AS revenue,
       sign(sum(review_score)) * floor((200 * abs(sum(review_score)) + count(review_score)) / (2 * count(review_score))) / 100 AS avg_satisfaction
FROM build_fact_orders f JOIN build_dim_customer c ON f.customer_key = c.customer_key AND c.is_current
WHERE order_status = 'delivered'
GROUP BY customer_state
