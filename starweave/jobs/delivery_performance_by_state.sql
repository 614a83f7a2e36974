-- Delivered lines per (customer state, lateness bucket) with mean review and share of the state.
-- uses: build_fact_orders, build_dim_customer
WITH l AS (
  SELECT c.customer_state, f.review_score,
         CASE WHEN delivery_days <= 0 THEN 'Early' WHEN delivery_days <= 3 THEN 'On Time'
              WHEN delivery_days <= 7 THEN 'Slightly Late' ELSE 'Late (7+ days)' END AS delivery_bucket
  FROM build_fact_orders f JOIN build_dim_customer c ON f.customer_key = c.customer_key AND c.is_current
  WHERE order_status = 'delivered' AND delivery_days IS NOT NULL
), g AS (
  SELECT customer_state, delivery_bucket, CAST(count(*) AS BIGINT) AS orders,
         sign(sum(review_score)) * floor((200 * abs(sum(review_score)) + count(review_score)) / (2 * count(review_score))) / 100 AS avg_review
  FROM l GROUP BY 1, 2
)
SELECT customer_state, delivery_bucket, orders, avg_review,
       round(CAST(orders AS DOUBLE) / sum(orders) OVER (PARTITION BY customer_state), 4) AS share
FROM g
