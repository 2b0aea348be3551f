-- Products connected by chains of pairs that share three baskets.
-- uses: product_pairs
WITH RECURSIVE links AS (SELECT product_id, partner_id FROM product_pairs WHERE shared_orders >= 3),
reached (product_id, origin) AS (
    SELECT product_id, product_id FROM links GROUP BY product_id HAVING product_id < min(partner_id)
    UNION
    SELECT partner_id, origin FROM reached JOIN links USING (product_id)
)
SELECT
    product_id,
    min(origin) AS family_id,
    count(*) OVER (PARTITION BY min(origin)) AS family_size,
    (SELECT count(*) FROM links WHERE links.product_id = reached.product_id) AS link_count
FROM reached
GROUP BY product_id
