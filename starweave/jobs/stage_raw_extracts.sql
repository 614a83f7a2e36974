-- Rows staged per raw table (every row, repeats kept).
SELECT 'shop_orders' AS table_name, CAST(count(*) AS BIGINT) AS rows_staged FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'order_payments', count(*) FROM order_payments
UNION ALL SELECT 'order_reviews', count(*) FROM order_reviews
UNION ALL SELECT 'shop_customers', count(*) FROM shop_customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'sellers', count(*) FROM sellers
UNION ALL SELECT 'geolocation', count(*) FROM geolocation
UNION ALL SELECT 'category_translation', count(*) FROM category_translation
