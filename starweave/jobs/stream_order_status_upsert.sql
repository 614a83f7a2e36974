-- The streamed current-orders table equals each order's latest extracted row.
-- uses: order_status_upsert
SELECT * FROM order_status_upsert
