-- One returns row per loaded line whose order status is exactly 'canceled'; keyed by the line's order_key.
-- uses: build_fact_orders
SELECT order_key AS return_key, order_id, customer_key, product_key, CAST(NULL AS INTEGER) AS cancel_date_key,
       price AS original_price, review_score, 'customer_request' AS cancellation_reason,
       TIMESTAMP '2019-02-01 00:00:00' AS etl_loaded_at
FROM build_fact_orders WHERE order_status = 'canceled'
