-- Every calendar day against the visits of the 30 days that end with it.
WITH latest AS (
  SELECT order_id, max({'file_date': file_date, 'customer': customer_id, 'day': CAST(order_purchase_timestamp AS DATE)}) AS r
  FROM shop_orders GROUP BY 1
), visits AS (
  SELECT DISTINCT r.customer AS customer_id, r.day AS visited
  FROM latest WHERE r.day BETWEEN DATE '2015-01-01' AND DATE '2020-12-31'
), firsts AS (
  SELECT customer_id, min(visited) AS first_day FROM visits WHERE customer_id IS NOT NULL GROUP BY 1
), days AS (
  SELECT CAST(unnest(generate_series((SELECT min(visited) FROM visits), (SELECT max(visited) FROM visits), INTERVAL 1 DAY)) AS DATE) AS day
)
SELECT day,
       count(DISTINCT customer_id) FILTER (WHERE visited = day) AS active_1d,
       count(DISTINCT customer_id) FILTER (WHERE visited > day - 7) AS active_7d,
       count(DISTINCT customer_id) AS active_30d,
       (SELECT count(*) FROM firsts WHERE first_day = day) AS new_customers
FROM days LEFT JOIN visits ON visited BETWEEN day - 29 AND day
GROUP BY day
