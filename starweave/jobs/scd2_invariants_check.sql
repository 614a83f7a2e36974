-- Violations of the Type 2 invariants in both versioned dimensions (eight rows).
-- uses: build_dim_customer, build_dim_product
WITH c AS (SELECT customer_id AS id, customer_key AS k, effective_date, expiry_date, is_current FROM build_dim_customer),
p AS (SELECT product_id AS id, product_key AS k, effective_date, expiry_date, is_current FROM build_dim_product),
dims AS (SELECT 'dim_customer' AS dimension, * FROM c UNION ALL SELECT 'dim_product', * FROM p),
nxt AS (SELECT *, lead(effective_date) OVER (PARTITION BY dimension, id ORDER BY effective_date, k) AS next_start FROM dims),
valid AS (SELECT * FROM dims WHERE expiry_date >= effective_date)
SELECT dimension, 'one_current' AS invariant,
       CAST(count(*) FILTER (WHERE n <> 1) AS BIGINT) AS violations
FROM (SELECT dimension, id, count(*) FILTER (WHERE is_current) AS n FROM dims GROUP BY 1, 2) GROUP BY 1
UNION ALL
SELECT dimension, 'open_end', CAST(count(*) FILTER (WHERE is_current AND expiry_date <> DATE '9999-12-31') AS BIGINT) FROM dims GROUP BY 1
UNION ALL
SELECT dimension, 'contiguous', CAST(count(*) FILTER (WHERE NOT is_current AND (next_start IS NULL OR expiry_date <> CAST(next_start - INTERVAL 1 DAY AS DATE))) AS BIGINT) FROM nxt GROUP BY 1
UNION ALL
SELECT dimension, 'no_overlap', CAST(coalesce(sum(open_before) FILTER (WHERE kind = 1), 0) AS BIGINT)
FROM (
  SELECT dimension, kind,
         coalesce(sum(CASE WHEN kind = 1 THEN 1 ELSE -1 END) OVER (
           PARTITION BY dimension, id ORDER BY at_day, kind, tie NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS open_before
  FROM (
    SELECT dimension, id, effective_date AS at_day, 1 AS kind, k AS tie FROM valid
    UNION ALL
    SELECT dimension, id, CAST(expiry_date + INTERVAL 1 DAY AS DATE), 0, NULL FROM valid
  )
)
GROUP BY 1
