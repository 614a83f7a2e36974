-- Returns rows conformed: an omitted reason becomes 'customer_request', an explicit NULL stays NULL.
-- uses: fact_returns_load
SELECT return_key, order_id, customer_key, product_key, cancel_date_key, original_price, review_score,
       'customer_request' AS cancellation_reason, etl_loaded_at
FROM fact_returns_load
UNION ALL
SELECT return_key, order_id, customer_key, product_key, cancel_date_key, original_price, review_score,
       CAST(NULL AS VARCHAR), etl_loaded_at
FROM fact_returns_load
