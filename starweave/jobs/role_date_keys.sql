-- Each line's purchase and delivery date keys (days since 2014-12-31 inside the calendar).
-- uses: resolved_lines
SELECT order_id, order_item_id, order_purchase_date_key, order_delivered_date_key FROM resolved_lines
