-- Distinct customers counted month by month from the orders themselves.
WITH latest AS (
  SELECT order_id, max({'file_date': file_date, 'customer': customer_id, 'day': CAST(order_purchase_timestamp AS DATE)}) AS r
  FROM shop_orders GROUP BY 1
)
SELECT CAST(date_trunc('month', r.day) AS DATE) AS month, count(DISTINCT r.customer) AS customers
FROM latest
WHERE r.day BETWEEN DATE '2015-01-01' AND DATE '2020-12-31' AND r.customer IS NOT NULL
GROUP BY 1
