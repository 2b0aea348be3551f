-- The status flow by each order's newest update.
-- uses: newest_updates
SELECT
    unnest(['purchased', 'shipped']) AS source_status,
    unnest(['shipped', 'delivered']) AS target_status,
    unnest([under_way + arrived, arrived]) AS order_count
FROM (
    SELECT
        count(*) FILTER (order_status = 'shipped') AS under_way,
        count(*) FILTER (order_status = 'delivered') AS arrived
    FROM newest_updates
    WHERE NOT is_deleted
)
