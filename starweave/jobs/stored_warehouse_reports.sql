-- Rows and revenue of the six business reports over the full load.
-- uses: monthly_revenue, category_revenue_top20, state_revenue, delivery_performance, scd2_version_audit, warehouse_load
SELECT 'monthly_revenue' AS report, count(*) AS report_rows, CAST(sum(gross_revenue) AS DECIMAL(20,2)) AS revenue FROM monthly_revenue
UNION ALL SELECT 'category_revenue_top20', count(*), CAST(sum(revenue) AS DECIMAL(20,2)) FROM category_revenue_top20
UNION ALL SELECT 'state_revenue', count(*), CAST(sum(revenue) AS DECIMAL(20,2)) FROM state_revenue
UNION ALL SELECT 'delivery_performance', count(*), NULL FROM delivery_performance
UNION ALL SELECT 'scd2_version_audit', count(*), NULL FROM scd2_version_audit
UNION ALL SELECT 'etl_audit_recent', count(*), NULL FROM warehouse_load
