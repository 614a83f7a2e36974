-- Delivered lines with known lateness per bucket, with their mean review.
-- uses: build_fact_orders
SELECT CASE WHEN delivery_days <= 0 THEN 'Early' WHEN delivery_days <= 3 THEN 'On Time'
            WHEN delivery_days <= 7 THEN 'Slightly Late' ELSE 'Late (7+ days)' END AS delivery_bucket,
       CAST(count(*) AS BIGINT) AS orders,
       sign(sum(review_score)) * floor((200 * abs(sum(review_score)) + count(review_score)) / (2 * count(review_score))) / 100 AS avg_review
FROM build_fact_orders WHERE order_status = 'delivered' AND delivery_days IS NOT NULL
GROUP BY 1
