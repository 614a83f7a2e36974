-- Orders whose payments differ from their lines' price plus freight.
WITH l AS (
  SELECT order_id, CAST(sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS DECIMAL(20,2)) AS line_value,
         CAST(count(*) AS BIGINT) AS lines
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY file_date DESC, price DESC NULLS LAST) AS rn FROM order_items)
  WHERE rn = 1 GROUP BY order_id
), p AS (
  SELECT order_id, CAST(sum(payment_value) AS DECIMAL(20,2)) AS payment_value
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY file_date DESC) AS rn FROM order_payments)
  WHERE rn = 1 GROUP BY order_id
)
SELECT coalesce(l.order_id, p.order_id) AS order_id, line_value, payment_value,
       CAST(payment_value - line_value AS DECIMAL(21,2)) AS difference, coalesce(lines, 0) AS lines
FROM l FULL JOIN p ON l.order_id = p.order_id
WHERE line_value IS NULL OR payment_value IS NULL OR line_value <> payment_value
