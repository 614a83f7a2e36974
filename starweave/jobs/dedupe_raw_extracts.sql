-- Rows in and rows after removing exact repeats, per raw table.
SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS rows_distinct
UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items))
UNION ALL SELECT 'order_payments', (SELECT count(*) FROM order_payments), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments))
UNION ALL SELECT 'order_reviews', (SELECT count(*) FROM order_reviews), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews))
UNION ALL SELECT 'shop_customers', (SELECT count(*) FROM shop_customers), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers))
UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM (SELECT DISTINCT * FROM products))
UNION ALL SELECT 'sellers', (SELECT count(*) FROM sellers), (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers))
UNION ALL SELECT 'geolocation', (SELECT count(*) FROM geolocation), (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation))
UNION ALL SELECT 'category_translation', (SELECT count(*) FROM category_translation), (SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation))
