-- Order lines with their order's newest row, counted per seller and month of purchase.
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY file_date DESC, order_status DESC NULLS LAST) AS rn FROM shop_orders) WHERE rn = 1
), l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY file_date DESC, price DESC NULLS LAST) AS rn FROM order_items) WHERE rn = 1
), r AS (
  SELECT order_id, round(avg(review_score)) AS score
  FROM (SELECT *, row_number() OVER (PARTITION BY review_id, order_id ORDER BY file_date DESC) AS rn FROM order_reviews)
  WHERE rn = 1 GROUP BY order_id
), x AS (
  SELECT l.seller_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, l.order_id,
         lower(trim(o.order_status)) = 'canceled' AS canceled,
         o.order_delivered_carrier_date AS handed, l.shipping_limit_date,
         CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_estimated_delivery_date AS DATE) AS days
  FROM l JOIN o USING (order_id)
), reviewed AS (
  SELECT seller_id, month, avg(score) AS avg_review
  FROM (SELECT DISTINCT seller_id, month, order_id FROM x) LEFT JOIN r USING (order_id) GROUP BY 1, 2
)
SELECT x.seller_id, x.month, count(*) AS lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (WHERE canceled) AS canceled_orders,
       count(handed) AS handed_over, count(*) FILTER (WHERE handed > shipping_limit_date) AS late_handovers,
       count(days) AS delivered, count(*) FILTER (WHERE days > 3) AS late_deliveries, any_value(avg_review) AS avg_review
FROM x JOIN reviewed ON x.seller_id IS NOT DISTINCT FROM reviewed.seller_id AND x.month IS NOT DISTINCT FROM reviewed.month
GROUP BY x.seller_id, x.month
