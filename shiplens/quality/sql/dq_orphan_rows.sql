-- References between the raw tables that point at nothing.
SELECT link, missing_key, count(*) AS row_count
FROM (
    SELECT 'item_order', order_id FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'payment_order', order_id FROM raw_order_payments ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'review_order', order_id FROM raw_order_reviews ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'item_product', product_id FROM raw_order_items ANTI JOIN raw_products USING (product_id)
    UNION ALL
    SELECT 'item_seller', seller_id FROM raw_order_items ANTI JOIN raw_sellers USING (seller_id)
    UNION ALL
    SELECT 'order_customer', customer_id FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL
    SELECT 'product_category', product_category_name
    FROM raw_products ANTI JOIN raw_category_translation USING (product_category_name)
    UNION ALL
    SELECT 'customer_zip', customer_zip_code_prefix
    FROM raw_customers
    ANTI JOIN raw_geolocation ON customer_zip_code_prefix = geolocation_zip_code_prefix
) AS orphans (link, missing_key)
GROUP BY ALL
