-- Revenue per seller of lines not cancelled or unavailable.
-- uses: build_fact_orders, build_dim_seller
SELECT s.seller_id, s.seller_state, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS line_items, CAST(sum(price) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(freight_value) AS DECIMAL(20,2)) AS freight
FROM build_fact_orders f JOIN build_dim_seller s USING (seller_key)
WHERE order_status NOT IN ('canceled', 'unavailable')
GROUP BY 1, 2
