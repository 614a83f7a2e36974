-- Fact lines with the customer and product versions of their purchase date, the first one for older purchases.
-- uses: build_fact_orders, build_dim_customer, build_dim_product
WITH lines AS (
  SELECT f.order_id, f.order_item_id, CAST(DATE '2014-12-31' + order_purchase_date_key AS DATE) AS purchase_date,
         f.price, c.customer_id, p.product_id
  FROM build_fact_orders f JOIN build_dim_customer c USING (customer_key) JOIN build_dim_product p USING (product_key)
)
SELECT order_id, order_item_id, purchase_date,
       c.effective_date AS customer_effective_date, c.customer_state,
       p.effective_date AS product_effective_date, p.product_category, price
FROM lines l
JOIN build_dim_customer c ON c.customer_id = l.customer_id AND c.effective_date =
  (SELECT coalesce(max(effective_date) FILTER (WHERE effective_date <= purchase_date), min(effective_date))
   FROM build_dim_customer v WHERE v.customer_id = l.customer_id)
JOIN build_dim_product p ON p.product_id = l.product_id AND p.effective_date =
  (SELECT coalesce(max(effective_date) FILTER (WHERE effective_date <= purchase_date), min(effective_date))
   FROM build_dim_product v WHERE v.product_id = l.product_id)
