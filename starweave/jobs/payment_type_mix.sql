-- Orders, once-per-order payment value and mean instalments per rolled-up payment type.
-- uses: build_fact_orders, build_dim_payment_type
WITH o AS (
  SELECT order_id, max(payment_type_key) AS k, max(payment_value) AS pv, max(payment_installments) AS inst
  FROM build_fact_orders GROUP BY order_id
)
SELECT t.payment_type, CAST(count(*) AS BIGINT) AS orders, CAST(sum(pv) AS DECIMAL(20,2)) AS payment_value,
       sign(sum(inst)) * floor((200 * abs(sum(inst)) + count(inst)) / (2 * count(inst))) / 100 AS avg_installments
FROM o LEFT JOIN build_dim_payment_type t ON o.k = t.payment_type_key
GROUP BY t.payment_type
