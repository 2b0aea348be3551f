-- Missing, unreadable, out-of-range and valid values in each typed raw column.
-- uses: raw_cells
WITH typed AS (
    SELECT
        *,
        table_name = 'raw_orders' AND regexp_matches(column_name, '_(timestamp|at|date)$')
            OR column_name = 'shipping_limit_date' AS is_time,
        try_strptime(regexp_extract(text, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S')
            AS instant,
        try_cast(regexp_extract(text, '^-?\d+(\.\d+)?$') AS DOUBLE) AS number,
        CASE
            WHEN NOT is_cell THEN NULL
            WHEN ifnull(text, '') = '' THEN 'missing'
            WHEN is_time THEN if(instant IS NULL, 'unreadable', 'valid')
            WHEN number IS NULL THEN 'unreadable'
            WHEN CASE column_name
                WHEN 'review_score' THEN number BETWEEN 1 AND 5
                WHEN 'geolocation_lat' THEN abs(number) <= 90
                WHEN 'geolocation_lng' THEN abs(number) <= 180
                ELSE number > 0
            END THEN 'valid'
            ELSE 'out_of_range'
        END AS verdict
    FROM raw_cells
    WHERE is_time OR column_name IN (
        'order_item_id', 'price', 'freight_value', 'payment_value',
        'review_score', 'geolocation_lat', 'geolocation_lng'
    )
)
SELECT
    table_name,
    column_name,
    count(*) FILTER (verdict = 'missing') AS missing_count,
    count(*) FILTER (verdict = 'unreadable') AS unreadable_count,
    count(*) FILTER (verdict = 'out_of_range') AS out_of_range_count,
    count(*) FILTER (verdict = 'valid') AS valid_count
FROM typed
GROUP BY ALL
