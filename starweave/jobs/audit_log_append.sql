-- The audit log after the full load and the last extract day applied again on top of it.
-- uses: warehouse_load, build_fact_orders
WITH last_day AS (
  SELECT max(file_date) AS d FROM (
    SELECT file_date FROM shop_orders UNION ALL SELECT file_date FROM order_items
    UNION ALL SELECT file_date FROM order_payments UNION ALL SELECT file_date FROM order_reviews
    UNION ALL SELECT file_date FROM shop_customers UNION ALL SELECT file_date FROM products
    UNION ALL SELECT file_date FROM sellers)
), again AS (
  SELECT 1 AS step, 'dw.dim_date' AS table_name, 0 AS skip
  UNION ALL SELECT 2, 'dw.dim_payment_type', 0
  UNION ALL SELECT 3, 'dw.dim_seller',
    (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers, last_day WHERE file_date = d))
  UNION ALL SELECT 4, 'dw.dim_customer',
    (SELECT count(*) FROM (SELECT DISTINCT customer_id, customer_city, customer_state, customer_zip_code_prefix
                           FROM shop_customers, last_day WHERE file_date = d))
  UNION ALL SELECT 5, 'dw.dim_product',
    (SELECT count(*) FROM (SELECT DISTINCT product_id, product_category_name, product_weight_g, product_length_cm,
                                           product_height_cm, product_width_cm FROM products, last_day WHERE file_date = d))
  UNION ALL SELECT 6, 'dw.fact_orders', (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items)) - (SELECT count(*) FROM build_fact_orders)
), full_rows AS (
  SELECT CASE table_name WHEN 'dw.dim_date' THEN 1 WHEN 'dw.dim_payment_type' THEN 2 WHEN 'dw.dim_seller' THEN 3
                         WHEN 'dw.dim_customer' THEN 4 WHEN 'dw.dim_product' THEN 5 ELSE 6 END AS step, *
  FROM warehouse_load
)
SELECT CAST(step AS BIGINT) AS log_id, batch_id, table_name, rows_inserted, rows_updated, rows_skipped, status, run_at,
       CAST(NULL AS VARCHAR) AS notes
FROM full_rows
UNION ALL
SELECT CAST(6 + step AS BIGINT), 'batch_last', table_name, 0, 0, CAST(skip AS INTEGER), 'success',
       TIMESTAMP '2019-02-02 00:00:00', CAST(NULL AS VARCHAR)
FROM again
