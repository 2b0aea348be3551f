-- Which files of the manifest have landed with some content in each batch.
WITH batches AS (
    SELECT
        batch_id,
        [
            'category_translation.csv', 'customers.csv', 'geolocation.csv', 'order_items.csv',
            'order_payments.csv', 'order_reviews.csv', 'orders.csv', 'products.csv', 'sellers.csv'
        ] AS expected,
        list(file_name) AS sent,
        ifnull(list(file_name) FILTER (content <> ''), []) AS filled
    FROM csv_drops
    GROUP BY batch_id
)
SELECT
    batch_id,
    len(list_intersect(expected, filled)) AS files_present,
    ifnull(
        array_to_string([name FOR name IN expected IF NOT list_contains(filled, name)], ','), ''
    ) AS missing_files,
    len([name FOR name IN sent IF NOT list_contains(expected, name)]) AS stray_files,
    list_contains(filled, 'orders.csv') AS orders_ready,
    list_has_all(filled, expected) AS ready
FROM batches
