-- What each known seller contributes to an order.
-- uses: billable_items
SELECT order_id, seller_id, sum(amount) AS amount, sum(freight) AS freight
FROM billable_items
WHERE seller_id IS NOT NULL
GROUP BY ALL
