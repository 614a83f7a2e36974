-- Natural keys carrying two or more distinct rows (file dates ignored).
SELECT 'sellers' AS table_name, seller_id AS key_value, CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT DISTINCT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM sellers)
GROUP BY seller_id HAVING count(*) > 1
UNION ALL
SELECT 'category_translation', product_category_name, count(*)
FROM (SELECT DISTINCT product_category_name, product_category_name_english FROM category_translation)
GROUP BY product_category_name HAVING count(*) > 1
UNION ALL
SELECT 'order_items', order_id || '|' || CAST(order_item_id AS VARCHAR), count(*)
FROM (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value FROM order_items)
GROUP BY order_id, order_item_id HAVING count(*) > 1
UNION ALL
SELECT 'order_payments', order_id || '|' || CAST(payment_sequential AS VARCHAR), count(*)
FROM (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM order_payments)
GROUP BY order_id, payment_sequential HAVING count(*) > 1
