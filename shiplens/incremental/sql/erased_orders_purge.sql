-- How many rows of each table go with the erased orders.
WITH erased AS (
    SELECT order_id FROM order_updates
    GROUP BY order_id
    HAVING last(operation ORDER BY changed_at, update_id) = 'delete'
), by_order (table_name, customer_id, goes) AS (
    SELECT 'raw_orders', customer_id, order_id IN (FROM erased) FROM raw_orders
    UNION ALL SELECT 'raw_order_items', NULL, order_id IN (FROM erased) FROM raw_order_items
    UNION ALL SELECT 'raw_order_payments', NULL, order_id IN (FROM erased) FROM raw_order_payments
    UNION ALL SELECT 'raw_order_reviews', NULL, order_id IN (FROM erased) FROM raw_order_reviews
    UNION ALL SELECT 'review_followups', NULL, order_id IN (FROM erased) FROM review_followups
    UNION ALL
    SELECT 'order_updates', customer_id, order_id IN (FROM erased) AND operation <> 'delete'
    FROM order_updates
), fates AS (
    SELECT table_name, goes, 1 AS one FROM by_order
    UNION ALL
    SELECT
        'raw_customers',
        customer_id IN (SELECT customer_id FROM by_order GROUP BY 1 HAVING bool_and(goes)),
        1
    FROM raw_customers
)
SELECT
    table_name,
    count(one) AS rows_before,
    count(one) FILTER (goes) AS rows_removed,
    rows_before - rows_removed AS rows_after
FROM (
    VALUES ('raw_orders'), ('raw_order_items'), ('raw_order_payments'), ('raw_order_reviews'),
        ('review_followups'), ('order_updates'), ('raw_customers')
) AS names (table_name)
LEFT JOIN fates USING (table_name)
GROUP BY table_name
