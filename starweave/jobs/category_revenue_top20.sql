-- Top twenty categories by delivered revenue on current product versions.
-- uses: build_fact_orders, build_dim_product
SELECT product_category, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(price) AS DECIMAL(20,2)) AS revenue,
       sign(sum(review_score)) * floor((200 * abs(sum(review_score)) + count(review_score)) / (2 * count(review_score))) / 100 AS avg_review,
       sign(sum(delivery_days)) * floor((20 * abs(sum(delivery_days)) + count(delivery_days)) / (2 * count(delivery_days))) / 10 AS avg_delivery_days
FROM build_fact_orders f JOIN build_dim_product p ON f.product_key = p.product_key AND p.is_current
WHERE order_status = 'delivered'
GROUP BY product_category
ORDER BY revenue DESC NULLS FIRST, product_category ASC NULLS FIRST
LIMIT 20
