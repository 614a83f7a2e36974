-- Per seller: lines (each counted once, from its earliest row), revenue and first and last arrival days.
WITH lines AS (
  SELECT order_id, order_item_id,
         arg_min(seller_id, file_date) AS seller_id, arg_min(price, file_date) AS price, min(file_date) AS file_date
  FROM order_items GROUP BY 1, 2
)
SELECT seller_id, CAST(count(*) AS BIGINT) AS lines, CAST(sum(price) AS DECIMAL(20,2)) AS revenue,
       min(file_date) AS first_file_date, max(file_date) AS last_file_date
FROM lines GROUP BY seller_id
