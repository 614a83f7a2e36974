-- Each line's current customer and product keys.
-- uses: resolved_lines
SELECT order_id, order_item_id, customer_key, product_key,
       customer_key IS NOT NULL AS customer_resolved, product_key IS NOT NULL AS product_resolved
FROM resolved_lines
