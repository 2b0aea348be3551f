-- The newest update of each order.
-- uses: distinct_updates
SELECT *
FROM distinct_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
