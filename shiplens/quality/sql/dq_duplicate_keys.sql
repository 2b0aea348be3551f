-- Key values that several raw rows hold, with the number of different rows among them.
SELECT *
FROM (
    SELECT 'order', order_id, NULL::VARCHAR, count(*), count(DISTINCT raw_orders)
    FROM raw_orders GROUP BY order_id
    UNION ALL
    SELECT 'order_item', order_id, order_item_id, count(*), count(DISTINCT raw_order_items)
    FROM raw_order_items WHERE order_item_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'order_payment', order_id, payment_sequential, count(*), count(DISTINCT payments)
    FROM raw_order_payments AS payments WHERE payment_sequential IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'review', review_id, NULL, count(*), count(DISTINCT raw_order_reviews)
    FROM raw_order_reviews GROUP BY review_id
    UNION ALL
    SELECT 'reviewed_order', order_id, NULL, count(*), count(DISTINCT raw_order_reviews)
    FROM raw_order_reviews GROUP BY order_id
) AS keyed (key_name, key_1, key_2, row_count, version_count)
WHERE key_1 IS NOT NULL AND row_count > 1
