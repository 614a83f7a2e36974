-- Each order's row from its latest extract file.
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, file_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY file_date DESC, order_status DESC NULLS LAST) AS rn
  FROM shop_orders
) WHERE rn = 1
