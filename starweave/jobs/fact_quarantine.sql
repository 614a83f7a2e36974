-- Resolved lines kept out of the fact, with the failed rules in rule order.
-- uses: resolved_lines
SELECT order_id, order_item_id, seller_id, purchase_date,
       concat_ws(',', CASE WHEN seller_key IS NULL THEN 'unknown_seller' END,
                      CASE WHEN order_purchase_date_key IS NULL THEN 'purchase_date_outside_calendar' END,
                      CASE WHEN price IS NULL THEN 'price_missing' END) AS reason
FROM resolved_lines
WHERE customer_key IS NOT NULL AND product_key IS NOT NULL
  AND (seller_key IS NULL OR order_purchase_date_key IS NULL OR price IS NULL)
