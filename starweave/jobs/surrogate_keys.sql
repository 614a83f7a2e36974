-- Sellers first filed before 2018-01-01 keep keys 1..n in seller_id order; the others follow.
WITH firsts AS (SELECT seller_id, min(file_date) AS first_day FROM sellers GROUP BY seller_id)
SELECT seller_id,
       CAST(CASE WHEN first_day < DATE '2018-01-01'
                 THEN row_number() OVER (PARTITION BY first_day < DATE '2018-01-01' ORDER BY seller_id)
                 ELSE (SELECT count(*) FROM firsts WHERE first_day < DATE '2018-01-01')
                      + row_number() OVER (PARTITION BY first_day < DATE '2018-01-01' ORDER BY seller_id) END AS BIGINT) AS seller_key,
       first_day >= DATE '2018-01-01' AS is_new
FROM firsts
