-- Lines that arrived more than 30 days after their order's purchase day.
WITH lines AS (
  SELECT order_id, order_item_id, min(file_date) AS arrival FROM order_items GROUP BY 1, 2
), o AS (
  SELECT order_id, CAST(arg_min(order_purchase_timestamp, file_date) AS DATE) AS purchase_date
  FROM shop_orders GROUP BY 1
)
SELECT order_id, order_item_id, purchase_date, arrival AS arrival_date,
       CAST(arrival - purchase_date AS INTEGER) AS days_late
FROM lines JOIN o USING (order_id)
WHERE arrival - purchase_date > 30
