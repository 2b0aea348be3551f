-- What staging does with each seller's item rows.
-- uses: item_rows
SELECT
    seller_id,
    CASE
        WHEN amount IS NULL OR freight IS NULL THEN 'unreadable'
        WHEN amount <= 0 THEN 'price_not_positive'
        WHEN freight <= 0 THEN 'freight_not_positive'
        WHEN freight > amount THEN 'freight_above_price'
        ELSE 'kept'
    END AS outcome,
    count(*) AS item_rows,
    sum(if(amount > 0, amount, 0)) AS price_total,
    count(*) / sum(count(*)) OVER (PARTITION BY seller_id) AS row_share
FROM item_rows
GROUP BY seller_id, outcome
