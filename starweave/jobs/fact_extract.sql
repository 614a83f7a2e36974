-- One row per order line with dates, lateness and the order's payment and review.
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY file_date DESC, order_status DESC NULLS LAST) AS rn FROM shop_orders) WHERE rn = 1
), l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY file_date DESC, price DESC NULLS LAST) AS rn FROM order_items) WHERE rn = 1
), p AS (
  SELECT order_id, CAST(sum(payment_value) AS DECIMAL(20,2)) AS payment_value,
         max(payment_installments) AS payment_installments, max(payment_type) AS payment_type
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY file_date DESC) AS rn FROM order_payments)
  WHERE rn = 1 GROUP BY order_id
), r AS (
  SELECT order_id, CAST(round(avg(review_score)) AS SMALLINT) AS review_score
  FROM (SELECT *, row_number() OVER (PARTITION BY review_id, order_id ORDER BY file_date DESC) AS rn FROM order_reviews)
  WHERE rn = 1 GROUP BY order_id
)
SELECT l.order_id, l.order_item_id, o.customer_id, l.product_id, l.seller_id,
       CAST(o.order_purchase_timestamp AS DATE) AS purchase_date,
       CAST(o.order_delivered_customer_date AS DATE) AS delivered_date,
       l.price, l.freight_value, p.payment_value, p.payment_installments, p.payment_type, r.review_score,
       o.order_status,
       CAST(CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_estimated_delivery_date AS DATE) AS INTEGER) AS delivery_days
FROM l JOIN o USING (order_id) LEFT JOIN p USING (order_id) LEFT JOIN r USING (order_id)
