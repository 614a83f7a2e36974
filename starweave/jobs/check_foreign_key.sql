-- References in the feeds with no row in the table they point to.
SELECT 'order_items' AS child_table, 'order_id' AS child_column, order_id AS missing_value, CAST(count(*) AS BIGINT) AS rows
FROM order_items WHERE order_id NOT IN (SELECT order_id FROM shop_orders) GROUP BY order_id
UNION ALL
SELECT 'order_items', 'product_id', product_id, count(*) FROM order_items
WHERE product_id NOT IN (SELECT product_id FROM products) GROUP BY product_id
UNION ALL
SELECT 'order_items', 'seller_id', seller_id, count(*) FROM order_items
WHERE seller_id NOT IN (SELECT seller_id FROM sellers) GROUP BY seller_id
UNION ALL
SELECT 'shop_orders', 'customer_id', customer_id, count(*) FROM shop_orders
WHERE customer_id NOT IN (SELECT customer_id FROM shop_customers) GROUP BY customer_id
UNION ALL
SELECT 'order_payments', 'order_id', order_id, count(*) FROM order_payments
WHERE order_id NOT IN (SELECT order_id FROM shop_orders) GROUP BY order_id
UNION ALL
SELECT 'order_reviews', 'order_id', order_id, count(*) FROM order_reviews
WHERE order_id NOT IN (SELECT order_id FROM shop_orders) GROUP BY order_id
