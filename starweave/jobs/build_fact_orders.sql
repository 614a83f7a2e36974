-- The order-line fact of the full load: resolved, non-quarantined lines with their keys.
-- uses: resolved_lines
SELECT CAST(row_number() OVER (ORDER BY order_id, order_item_id) AS BIGINT) AS order_key,
       order_id, order_item_id, customer_key, product_key, seller_key,
       order_purchase_date_key, order_delivered_date_key, payment_type_key,
       price, freight_value, CAST(payment_value AS DECIMAL(10,2)) AS payment_value,
       payment_installments, review_score, delivery_days, order_status,
       TIMESTAMP '2019-02-01 00:00:00' AS etl_loaded_at, 'batch_full' AS etl_batch_id
FROM resolved_lines
WHERE customer_key IS NOT NULL AND product_key IS NOT NULL AND seller_key IS NOT NULL
  AND order_purchase_date_key IS NOT NULL AND price IS NOT NULL
