-- Monthly revenue of lines not cancelled or unavailable, payments summed per line.
-- uses: build_fact_orders
SELECT CAST(year(d) AS SMALLINT) AS year, monthname(d) AS month_name, CAST(month(d) AS SMALLINT) AS month_num,
       CAST(sum(price) AS DECIMAL(20,2)) AS gross_revenue,
       CAST(sum(freight_value) AS DECIMAL(20,2)) AS total_freight,
       CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_payment_collected,
       CAST(count(DISTINCT order_id) AS BIGINT) AS order_count, CAST(count(*) AS BIGINT) AS line_items
FROM (SELECT *, DATE '2014-12-31' + order_purchase_date_key AS d FROM build_fact_orders
      WHERE order_status NOT IN ('canceled', 'unavailable'))
GROUP BY 1, 2, 3
