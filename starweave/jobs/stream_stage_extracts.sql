-- Rows staged per feed and extract day.
SELECT table_name, file_date, CAST(count(*) AS BIGINT) AS rows_staged FROM (
  SELECT 'shop_orders' AS table_name, file_date FROM shop_orders
  UNION ALL SELECT 'order_items', file_date FROM order_items
  UNION ALL SELECT 'order_payments', file_date FROM order_payments
  UNION ALL SELECT 'order_reviews', file_date FROM order_reviews
  UNION ALL SELECT 'shop_customers', file_date FROM shop_customers
  UNION ALL SELECT 'products', file_date FROM products
  UNION ALL SELECT 'sellers', file_date FROM sellers
) GROUP BY 1, 2
