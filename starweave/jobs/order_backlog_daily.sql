-- Every calendar day against every order: its newest row by then, open statuses only.
WITH days AS (
  SELECT CAST(unnest(generate_series((SELECT min(file_date) FROM shop_orders), (SELECT max(file_date) FROM shop_orders),
                                     INTERVAL 1 DAY)) AS DATE) AS snapshot_date
), latest AS (
  SELECT snapshot_date, order_id,
         max({'file_date': file_date, 'status': lower(trim(order_status)), 'due': CAST(order_estimated_delivery_date AS DATE)}) AS r
  FROM days JOIN (SELECT DISTINCT order_id, file_date, order_status, order_estimated_delivery_date FROM shop_orders)
    ON file_date <= snapshot_date
  GROUP BY 1, 2
)
SELECT snapshot_date, r.status AS order_status, count(*) AS open_orders,
       count(*) FILTER (WHERE r.due < snapshot_date) AS overdue_orders
FROM latest
WHERE r.status IS NULL OR r.status NOT IN ('delivered', 'canceled', 'unavailable')
GROUP BY 1, 2
