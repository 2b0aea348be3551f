-- Orders still awaited whose estimate lies before the date of the feed's newest change.
-- uses: newest_updates
SELECT
    order_id,
    order_status,
    estimated_ts::DATE AS estimate_date,
    changed_at AS last_changed_at,
    (SELECT max(changed_at)::DATE FROM order_updates) - estimated_ts::DATE AS days_overdue
FROM newest_updates
WHERE NOT is_deleted
  AND order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped')
  AND estimated_ts::DATE < (SELECT max(changed_at)::DATE FROM order_updates)
