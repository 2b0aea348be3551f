-- Staged products, with the English category name or else the original one.
SELECT
    product_id,
    product_category_name,
    ifnull(product_category_name_english, product_category_name) AS product_category_name_en,
    raw_products.* EXCLUDE (product_id, product_category_name)
FROM raw_products
LEFT JOIN raw_category_translation USING (product_category_name)
