-- Payment-type dimension: distinct non-NULL types, keys in type order.
SELECT CAST(row_number() OVER (ORDER BY payment_type) AS INTEGER) AS payment_type_key, payment_type
FROM (SELECT DISTINCT payment_type FROM order_payments WHERE payment_type IS NOT NULL)
