-- Extract lines with every dimension key and their load outcome (building block of the fact).
-- uses: fact_extract, build_dim_customer, build_dim_product, build_dim_seller, build_dim_payment_type
SELECT x.*,
       c.customer_key, p.product_key, s.seller_key, t.payment_type_key,
       CASE WHEN x.purchase_date BETWEEN DATE '2015-01-01' AND DATE '2020-12-31'
            THEN CAST(x.purchase_date - DATE '2014-12-31' AS INTEGER) END AS order_purchase_date_key,
       CASE WHEN x.delivered_date BETWEEN DATE '2015-01-01' AND DATE '2020-12-31'
            THEN CAST(x.delivered_date - DATE '2014-12-31' AS INTEGER) END AS order_delivered_date_key
FROM fact_extract x
LEFT JOIN (SELECT customer_id, customer_key FROM build_dim_customer WHERE is_current) c USING (customer_id)
LEFT JOIN (SELECT product_id, product_key FROM build_dim_product WHERE is_current) p USING (product_id)
LEFT JOIN build_dim_seller s USING (seller_id)
LEFT JOIN build_dim_payment_type t USING (payment_type)
