-- Each order's recorded times on the clocks of Sao Paulo.
-- uses: distinct_orders
SELECT *
FROM (
    SELECT
        order_id,
        timezone(
            'America/Sao_Paulo',
            timezone('UTC', COLUMNS('^(purchase|approved|carrier|recorded|estimated)_ts$'))
        )
    FROM distinct_orders
) AS local_times (
    order_id, order_purchase_lt, order_approved_lt, order_delivered_carrier_lt,
    order_delivered_customer_lt, order_estimated_delivery_lt
)
