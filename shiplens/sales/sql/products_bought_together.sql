-- Each product's five most frequent partners.
-- uses: product_pairs
WITH popularity AS (SELECT product_id, count(*) AS order_count FROM baskets GROUP BY ALL)
SELECT
    pairs.product_id,
    partner_id,
    row_number() OVER (PARTITION BY pairs.product_id ORDER BY shared_orders DESC, partner_id)
        AS position,
    shared_orders,
    shared_orders / own.order_count AS confidence,
    confidence / (other.order_count / (SELECT count(DISTINCT order_id) FROM baskets)) AS lift
FROM product_pairs AS pairs
JOIN popularity AS own ON own.product_id = pairs.product_id
JOIN popularity AS other ON other.product_id = partner_id
WHERE shared_orders >= 2
QUALIFY position <= 5
