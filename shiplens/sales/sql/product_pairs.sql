-- The number of baskets that each product shares with each other.
-- uses: baskets
SELECT baskets.product_id, partners.product_id AS partner_id, count(*) AS shared_orders
FROM baskets
JOIN baskets AS partners USING (order_id)
WHERE baskets.product_id <> partners.product_id
GROUP BY ALL
