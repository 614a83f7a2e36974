-- Daily line revenue by purchase day; lines arriving more than 30 days after it are not counted.
WITH lines AS (
  SELECT order_id, order_item_id, arg_min(price, file_date) AS price, min(file_date) AS arrival
  FROM order_items GROUP BY 1, 2
), o AS (
  SELECT order_id, CAST(arg_min(order_purchase_timestamp, file_date) AS DATE) AS purchase_date
  FROM shop_orders GROUP BY 1
)
SELECT purchase_date, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(price) AS DECIMAL(20,2)) AS revenue
FROM lines JOIN o USING (order_id)
WHERE arrival - purchase_date <= 30
GROUP BY purchase_date
