-- Revenue and lines per purchase weekday (Monday 0), with revenue per distinct purchase day.
-- uses: build_fact_orders
WITH f AS (
  SELECT *, DATE '2014-12-31' + order_purchase_date_key AS d FROM build_fact_orders
  WHERE order_status NOT IN ('canceled', 'unavailable')
), g AS (
  SELECT CAST(isodow(d) - 1 AS SMALLINT) AS day_of_week, dayname(d) AS day_name, isodow(d) >= 6 AS is_weekend,
         CAST(count(DISTINCT order_id) AS BIGINT) AS order_count, CAST(count(*) AS BIGINT) AS line_items,
         CAST(sum(price) AS DECIMAL(20,2)) AS gross_revenue, CAST(count(DISTINCT d) AS BIGINT) AS days
  FROM f GROUP BY 1, 2, 3
)
SELECT *, CAST(round(gross_revenue / days, 2) AS DECIMAL(20,2)) AS revenue_per_day FROM g
