-- Purchases by month of the customer's first purchase and months since.
-- uses: build_fact_orders, build_dim_customer
WITH lines AS (
  SELECT customer_id, order_id, price, date_trunc('month', DATE '2014-12-31' + order_purchase_date_key) AS m
  FROM build_fact_orders JOIN build_dim_customer USING (customer_key)
  WHERE order_status NOT IN ('canceled', 'unavailable')
), cohorts AS (
  SELECT customer_id, min(m) AS cohort_month FROM lines GROUP BY 1
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY 1
)
SELECT CAST(cohort_month AS DATE) AS cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since,
       cohort_customers, count(DISTINCT customer_id) AS active_customers, count(DISTINCT order_id) AS orders,
       CAST(sum(price) AS DECIMAL(20,2)) AS revenue, count(DISTINCT customer_id) / cohort_customers AS retention
FROM lines JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, m, cohort_customers
