-- Sellers holding at least 1% of distinct order lines (seller of each line's earliest row).
WITH lines AS (
  SELECT order_id, order_item_id, arg_min(seller_id, file_date) AS seller_id FROM order_items GROUP BY 1, 2
), per AS (SELECT seller_id, CAST(count(*) AS DOUBLE) AS lines_estimate FROM lines GROUP BY 1)
SELECT seller_id, lines_estimate, lines_estimate / (SELECT sum(lines_estimate) FROM per) AS share_estimate
FROM per WHERE lines_estimate / (SELECT sum(lines_estimate) FROM per) >= 0.01
