-- Monthly revenue with each order's payment total counted once.
-- uses: build_fact_orders
WITH f AS (
  SELECT *, DATE '2014-12-31' + order_purchase_date_key AS d FROM build_fact_orders
  WHERE order_status NOT IN ('canceled', 'unavailable')
), orders AS (
  SELECT year(d) AS y, month(d) AS m, order_id, max(payment_value) AS pv FROM f GROUP BY 1, 2, 3
), paid AS (SELECT y, m, sum(pv) AS pv FROM orders GROUP BY 1, 2)
SELECT CAST(year(d) AS SMALLINT) AS year, monthname(d) AS month_name, CAST(month(d) AS SMALLINT) AS month_num,
       CAST(sum(price) AS DECIMAL(20,2)) AS gross_revenue,
       CAST(sum(freight_value) AS DECIMAL(20,2)) AS total_freight,
       CAST(any_value(paid.pv) AS DECIMAL(20,2)) AS total_payment_collected,
       CAST(count(DISTINCT order_id) AS BIGINT) AS order_count, CAST(count(*) AS BIGINT) AS line_items
FROM f JOIN paid ON year(f.d) = paid.y AND month(f.d) = paid.m
GROUP BY 1, 2, 3
