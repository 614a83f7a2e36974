-- Rows per table by days between the business event and its extract file.
SELECT table_name, days_late, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT 'shop_orders' AS table_name, CAST(file_date - CAST(order_purchase_timestamp AS DATE) AS INTEGER) AS days_late FROM shop_orders
  UNION ALL
  SELECT 'order_reviews', CAST(file_date - CAST(review_creation_date AS DATE) AS INTEGER) FROM order_reviews
) GROUP BY table_name, days_late
