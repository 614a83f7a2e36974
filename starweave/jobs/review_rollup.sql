-- Per order: mean review score rounded half away from zero (latest row per review and order).
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY review_id, order_id ORDER BY file_date DESC) AS rn
  FROM order_reviews
)
SELECT order_id,
       CAST(round(avg(review_score)) AS SMALLINT) AS review_score,
       CAST(count(*) AS BIGINT) AS reviews
FROM ranked WHERE rn = 1 GROUP BY order_id
