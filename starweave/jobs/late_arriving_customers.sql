-- Orders whose customer first reaches the customer feed after the order's first extract.
WITH o AS (
  SELECT order_id, arg_min(customer_id, file_date) AS customer_id, min(file_date) AS order_first
  FROM shop_orders GROUP BY order_id
), c AS (
  SELECT customer_id, min(file_date) AS customer_first FROM shop_customers GROUP BY customer_id
)
SELECT o.order_id, o.customer_id, order_first, customer_first,
       CAST(customer_first - order_first AS INTEGER) AS days_waiting
FROM o JOIN c USING (customer_id) WHERE customer_first > order_first
