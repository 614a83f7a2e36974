-- Per order: total payment value, most instalments, greatest type, payments (latest row per sequence).
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY file_date DESC) AS rn
  FROM order_payments
)
SELECT order_id,
       CAST(sum(payment_value) AS DECIMAL(20,2)) AS payment_value,
       CAST(max(payment_installments) AS SMALLINT) AS payment_installments,
       max(payment_type) AS payment_type,
       CAST(count(*) AS BIGINT) AS payments
FROM ranked WHERE rn = 1 GROUP BY order_id
