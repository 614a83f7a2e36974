-- Lines dropped because their customer or product has no current version.
-- uses: resolved_lines
SELECT order_id, order_item_id, customer_id, product_id,
       CASE WHEN customer_key IS NULL AND product_key IS NULL THEN 'both'
            WHEN customer_key IS NULL THEN 'customer' ELSE 'product' END AS missing
FROM resolved_lines WHERE customer_key IS NULL OR product_key IS NULL
