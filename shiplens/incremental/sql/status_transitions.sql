-- Every observed move between two statuses, with its share and median waiting time.
-- uses: distinct_updates
WITH changes AS (
    SELECT *
    FROM distinct_updates
    WHERE NOT is_deleted AND order_status IS NOT NULL
    QUALIFY order_status IS DISTINCT FROM lag(order_status) OVER (
        PARTITION BY order_id ORDER BY changed_at, update_id
    )
),
moves AS (
    SELECT
        order_id,
        order_status AS source_status,
        lead(order_status) OVER in_time AS target_status,
        date_diff('microsecond', changed_at, lead(changed_at) OVER in_time) / 3.6e9 AS hours
    FROM changes
    WINDOW in_time AS (PARTITION BY order_id ORDER BY changed_at, update_id)
)
SELECT
    source_status,
    target_status,
    count(*) AS move_count,
    count(DISTINCT order_id) AS order_count,
    count(*) / sum(count(*)) OVER (PARTITION BY source_status) AS source_share,
    median(hours) AS median_hours
FROM moves
WHERE target_status IS NOT NULL
GROUP BY source_status, target_status
