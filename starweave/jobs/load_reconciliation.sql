-- Extracted lines and revenue against loaded, dropped and quarantined ones.
-- uses: resolved_lines
WITH o AS (
  SELECT price,
         CASE WHEN customer_key IS NULL OR product_key IS NULL THEN 'dropped'
              WHEN seller_key IS NULL OR order_purchase_date_key IS NULL OR price IS NULL THEN 'quarantined'
              ELSE 'loaded' END AS outcome
  FROM resolved_lines
)
SELECT CAST(count(*) AS BIGINT) AS extracted_lines,
       CAST(count(*) FILTER (WHERE outcome = 'loaded') AS BIGINT) AS loaded_lines,
       CAST(count(*) FILTER (WHERE outcome = 'dropped') AS BIGINT) AS dropped_lines,
       CAST(count(*) FILTER (WHERE outcome = 'quarantined') AS BIGINT) AS quarantined_lines,
       CAST(sum(price) AS DECIMAL(20,2)) AS extracted_revenue,
       CAST(sum(price) FILTER (WHERE outcome = 'loaded') AS DECIMAL(20,2)) AS loaded_revenue,
       CAST(sum(price) FILTER (WHERE outcome = 'dropped') AS DECIMAL(20,2)) AS dropped_revenue,
       CAST(sum(price) FILTER (WHERE outcome = 'quarantined') AS DECIMAL(20,2)) AS quarantined_revenue
FROM o
