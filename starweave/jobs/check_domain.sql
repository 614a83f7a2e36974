-- Raw text values longer (in characters, as given) than the warehouse column they feed.
WITH v AS (
  SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, order_id AS value, 50 AS lim FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'customer_id', customer_id, 50 FROM shop_orders
  UNION ALL SELECT 'shop_orders', 'order_status', order_status, 20 FROM shop_orders
  UNION ALL SELECT 'order_items', 'order_id', order_id, 50 FROM order_items
  UNION ALL SELECT 'order_items', 'product_id', product_id, 50 FROM order_items
  UNION ALL SELECT 'order_items', 'seller_id', seller_id, 50 FROM order_items
  UNION ALL SELECT 'order_payments', 'order_id', order_id, 50 FROM order_payments
  UNION ALL SELECT 'order_payments', 'payment_type', payment_type, 30 FROM order_payments
  UNION ALL SELECT 'shop_customers', 'customer_id', customer_id, 50 FROM shop_customers
  UNION ALL SELECT 'shop_customers', 'customer_state', customer_state, 2 FROM shop_customers
  UNION ALL SELECT 'shop_customers', 'customer_zip_code_prefix', customer_zip_code_prefix, 10 FROM shop_customers
  UNION ALL SELECT 'shop_customers', 'customer_city', customer_city, 100 FROM shop_customers
  UNION ALL SELECT 'products', 'product_id', product_id, 50 FROM products
  UNION ALL SELECT 'products', 'product_category_name', product_category_name, 100 FROM products
  UNION ALL SELECT 'sellers', 'seller_id', seller_id, 50 FROM sellers
  UNION ALL SELECT 'sellers', 'seller_state', seller_state, 2 FROM sellers
  UNION ALL SELECT 'sellers', 'seller_zip_code_prefix', seller_zip_code_prefix, 10 FROM sellers
  UNION ALL SELECT 'sellers', 'seller_city', seller_city, 100 FROM sellers
)
SELECT table_name, column_name, value, CAST(count(*) AS BIGINT) AS rows
FROM v WHERE length(value) > lim GROUP BY 1, 2, 3
