-- Revenue by month, state and category, with subtotals.
-- uses: billable_items, sales, stg_products
SELECT
    3 - bit_count(grouping(purchase_month, customer_state, product_category_name_en))::BIGINT
        AS level,
    purchase_month,
    customer_state,
    product_category_name_en AS category,
    count(*) AS item_count,
    count(DISTINCT order_id) AS order_count,
    sum(amount) AS price_total,
    sum(freight) AS freight_total
FROM billable_items
JOIN sales USING (order_id)
LEFT JOIN raw_customers USING (customer_id)
LEFT JOIN stg_products USING (product_id)
GROUP BY ROLLUP (purchase_month, customer_state, product_category_name_en)
HAVING count(*) > 0
