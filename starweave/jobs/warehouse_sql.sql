-- Trade between seller and customer states per year of purchase.
-- uses: build_fact_orders, build_dim_seller, build_dim_customer
SELECT seller_state, customer_state,
       CAST(year(DATE '2014-12-31' + order_purchase_date_key) AS SMALLINT) AS year,
       count(DISTINCT order_id) AS orders, count(*) AS line_items, CAST(sum(price) AS DECIMAL(20,2)) AS revenue
FROM build_fact_orders JOIN build_dim_seller USING (seller_key) JOIN build_dim_customer USING (customer_key)
GROUP BY ALL
