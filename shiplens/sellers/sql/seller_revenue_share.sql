-- Sellers in order of revenue, with their own and their running share.
-- uses: billable_items, sales
SELECT
    *,
    row_number() OVER largest_first AS position,
    revenue_cents / nullif(sum(revenue_cents) OVER (), 0) AS revenue_share,
    sum(revenue_cents) OVER largest_first / nullif(sum(revenue_cents) OVER (), 0)
        AS cumulative_share
FROM (
    SELECT seller_id, sum(price::DECIMAL(30, 2) * 100)::BIGINT AS revenue_cents
    FROM billable_items
    SEMI JOIN sales USING (order_id)
    WHERE seller_id IS NOT NULL
    GROUP BY ALL
)
WINDOW largest_first AS (ORDER BY revenue_cents DESC, seller_id)
