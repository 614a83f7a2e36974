-- Each product row's category in English where a translation matches exactly.
SELECT p.product_id, p.file_date,
       coalesce(t.product_category_name_english, p.product_category_name) AS product_category,
       t.product_category_name IS NOT NULL AS translated
FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
