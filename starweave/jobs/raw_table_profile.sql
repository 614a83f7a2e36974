-- Rows, NULLs and exact distinct non-NULL values of every raw column.
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(order_id) AS BIGINT) AS null_rows, CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_values FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(customer_id) AS BIGINT) AS null_rows, CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_values FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(order_status) AS BIGINT) AS null_rows, CAST(count(DISTINCT order_status) AS BIGINT) AS distinct_values FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(order_purchase_timestamp) AS BIGINT) AS null_rows, CAST(count(DISTINCT order_purchase_timestamp) AS BIGINT) AS distinct_values FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_approved_at' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(order_approved_at) AS BIGINT) AS null_rows, CAST(count(DISTINCT order_approved_at) AS BIGINT) AS distinct_values FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(order_delivered_carrier_date) AS BIGINT) AS null_rows, CAST(count(DISTINCT order_delivered_carrier_date) AS BIGINT) AS distinct_values FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_customer_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(order_delivered_customer_date) AS BIGINT) AS null_rows, CAST(count(DISTINCT order_delivered_customer_date) AS BIGINT) AS distinct_values FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(order_estimated_delivery_date) AS BIGINT) AS null_rows, CAST(count(DISTINCT order_estimated_delivery_date) AS BIGINT) AS distinct_values FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'file_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(file_date) AS BIGINT) AS null_rows, CAST(count(DISTINCT file_date) AS BIGINT) AS distinct_values FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(order_id) AS BIGINT) AS null_rows, CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_values FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(order_item_id) AS BIGINT) AS null_rows, CAST(count(DISTINCT order_item_id) AS BIGINT) AS distinct_values FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(product_id) AS BIGINT) AS null_rows, CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_values FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(seller_id) AS BIGINT) AS null_rows, CAST(count(DISTINCT seller_id) AS BIGINT) AS distinct_values FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(shipping_limit_date) AS BIGINT) AS null_rows, CAST(count(DISTINCT shipping_limit_date) AS BIGINT) AS distinct_values FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(price) AS BIGINT) AS null_rows, CAST(count(DISTINCT price) AS BIGINT) AS distinct_values FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(freight_value) AS BIGINT) AS null_rows, CAST(count(DISTINCT freight_value) AS BIGINT) AS distinct_values FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'file_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(file_date) AS BIGINT) AS null_rows, CAST(count(DISTINCT file_date) AS BIGINT) AS distinct_values FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(order_id) AS BIGINT) AS null_rows, CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_values FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(payment_sequential) AS BIGINT) AS null_rows, CAST(count(DISTINCT payment_sequential) AS BIGINT) AS distinct_values FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(payment_type) AS BIGINT) AS null_rows, CAST(count(DISTINCT payment_type) AS BIGINT) AS distinct_values FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(payment_installments) AS BIGINT) AS null_rows, CAST(count(DISTINCT payment_installments) AS BIGINT) AS distinct_values FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(payment_value) AS BIGINT) AS null_rows, CAST(count(DISTINCT payment_value) AS BIGINT) AS distinct_values FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'file_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(file_date) AS BIGINT) AS null_rows, CAST(count(DISTINCT file_date) AS BIGINT) AS distinct_values FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(review_id) AS BIGINT) AS null_rows, CAST(count(DISTINCT review_id) AS BIGINT) AS distinct_values FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(order_id) AS BIGINT) AS null_rows, CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_values FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(review_score) AS BIGINT) AS null_rows, CAST(count(DISTINCT review_score) AS BIGINT) AS distinct_values FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(review_comment_title) AS BIGINT) AS null_rows, CAST(count(DISTINCT review_comment_title) AS BIGINT) AS distinct_values FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(review_comment_message) AS BIGINT) AS null_rows, CAST(count(DISTINCT review_comment_message) AS BIGINT) AS distinct_values FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(review_creation_date) AS BIGINT) AS null_rows, CAST(count(DISTINCT review_creation_date) AS BIGINT) AS distinct_values FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(review_answer_timestamp) AS BIGINT) AS null_rows, CAST(count(DISTINCT review_answer_timestamp) AS BIGINT) AS distinct_values FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'file_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(file_date) AS BIGINT) AS null_rows, CAST(count(DISTINCT file_date) AS BIGINT) AS distinct_values FROM order_reviews
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(customer_id) AS BIGINT) AS null_rows, CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_values FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_zip_code_prefix' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(customer_zip_code_prefix) AS BIGINT) AS null_rows, CAST(count(DISTINCT customer_zip_code_prefix) AS BIGINT) AS distinct_values FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_city' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(customer_city) AS BIGINT) AS null_rows, CAST(count(DISTINCT customer_city) AS BIGINT) AS distinct_values FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_state' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(customer_state) AS BIGINT) AS null_rows, CAST(count(DISTINCT customer_state) AS BIGINT) AS distinct_values FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'file_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(file_date) AS BIGINT) AS null_rows, CAST(count(DISTINCT file_date) AS BIGINT) AS distinct_values FROM shop_customers
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(product_id) AS BIGINT) AS null_rows, CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_values FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(product_category_name) AS BIGINT) AS null_rows, CAST(count(DISTINCT product_category_name) AS BIGINT) AS distinct_values FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name_length' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(product_name_length) AS BIGINT) AS null_rows, CAST(count(DISTINCT product_name_length) AS BIGINT) AS distinct_values FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_length' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(product_description_length) AS BIGINT) AS null_rows, CAST(count(DISTINCT product_description_length) AS BIGINT) AS distinct_values FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(product_photos_qty) AS BIGINT) AS null_rows, CAST(count(DISTINCT product_photos_qty) AS BIGINT) AS distinct_values FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(product_weight_g) AS BIGINT) AS null_rows, CAST(count(DISTINCT product_weight_g) AS BIGINT) AS distinct_values FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(product_length_cm) AS BIGINT) AS null_rows, CAST(count(DISTINCT product_length_cm) AS BIGINT) AS distinct_values FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(product_height_cm) AS BIGINT) AS null_rows, CAST(count(DISTINCT product_height_cm) AS BIGINT) AS distinct_values FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(product_width_cm) AS BIGINT) AS null_rows, CAST(count(DISTINCT product_width_cm) AS BIGINT) AS distinct_values FROM products
UNION ALL
SELECT 'products' AS table_name, 'file_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(file_date) AS BIGINT) AS null_rows, CAST(count(DISTINCT file_date) AS BIGINT) AS distinct_values FROM products
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(seller_id) AS BIGINT) AS null_rows, CAST(count(DISTINCT seller_id) AS BIGINT) AS distinct_values FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(seller_zip_code_prefix) AS BIGINT) AS null_rows, CAST(count(DISTINCT seller_zip_code_prefix) AS BIGINT) AS distinct_values FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(seller_city) AS BIGINT) AS null_rows, CAST(count(DISTINCT seller_city) AS BIGINT) AS distinct_values FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(seller_state) AS BIGINT) AS null_rows, CAST(count(DISTINCT seller_state) AS BIGINT) AS distinct_values FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'file_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(file_date) AS BIGINT) AS null_rows, CAST(count(DISTINCT file_date) AS BIGINT) AS distinct_values FROM sellers
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(geolocation_zip_code_prefix) AS BIGINT) AS null_rows, CAST(count(DISTINCT geolocation_zip_code_prefix) AS BIGINT) AS distinct_values FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(geolocation_lat) AS BIGINT) AS null_rows, CAST(count(DISTINCT geolocation_lat) AS BIGINT) AS distinct_values FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(geolocation_lng) AS BIGINT) AS null_rows, CAST(count(DISTINCT geolocation_lng) AS BIGINT) AS distinct_values FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(geolocation_city) AS BIGINT) AS null_rows, CAST(count(DISTINCT geolocation_city) AS BIGINT) AS distinct_values FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(geolocation_state) AS BIGINT) AS null_rows, CAST(count(DISTINCT geolocation_state) AS BIGINT) AS distinct_values FROM geolocation
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(product_category_name) AS BIGINT) AS null_rows, CAST(count(DISTINCT product_category_name) AS BIGINT) AS distinct_values FROM category_translation
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name_english' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(product_category_name_english) AS BIGINT) AS null_rows, CAST(count(DISTINCT product_category_name_english) AS BIGINT) AS distinct_values FROM category_translation
