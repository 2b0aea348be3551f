-- The periods that each order spent in one status, or deleted.
-- uses: distinct_updates
WITH states AS (
    SELECT
        order_id,
        changed_at,
        {'status': if(is_deleted, NULL, order_status), 'is_deleted': is_deleted} AS state,
        row_number() OVER (PARTITION BY order_id ORDER BY changed_at, update_id) AS place,
        count(*) OVER (PARTITION BY order_id) AS places
    FROM distinct_updates
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY order_id ORDER BY changed_at, update_id
    )
)
SELECT
    order_id,
    row_number() OVER periods AS version,
    state.status AS order_status,
    state.is_deleted AS is_deleted,
    changed_at AS valid_from,
    lead(changed_at) OVER periods AS valid_to,
    valid_to IS NULL AS is_current,
    ifnull(lead(place) OVER periods, places + 1) - place AS update_count
FROM states
WINDOW periods AS (PARTITION BY order_id ORDER BY place)
