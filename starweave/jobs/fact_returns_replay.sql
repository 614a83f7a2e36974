-- Lines of cancelled orders that can be loaded at all, with the first day the order was filed as cancelled.
-- uses: build_fact_orders
SELECT order_id, order_item_id, min(file_date) AS cancel_date,
       CASE WHEN min(file_date) BETWEEN DATE '2015-01-01' AND DATE '2020-12-31'
            THEN CAST(min(file_date) - DATE '2014-12-31' AS INTEGER) END AS cancel_date_key
FROM build_fact_orders JOIN (SELECT order_id, file_date FROM shop_orders WHERE order_status = 'canceled') USING (order_id)
GROUP BY order_id, order_item_id
