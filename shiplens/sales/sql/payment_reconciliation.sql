-- What each order was billed and what was paid, in cents.
WITH amounts (order_id, is_bill, text) AS (
    SELECT order_id, true, unnest([price, freight_value])
    FROM (SELECT DISTINCT * FROM raw_order_items)
    UNION ALL
    SELECT order_id, false, payment_value FROM (SELECT DISTINCT * FROM raw_order_payments)
)
SELECT
    order_id,
    ifnull(sum(cents) FILTER (is_bill), 0)::BIGINT AS billed_cents,
    ifnull(sum(cents) FILTER (NOT is_bill), 0)::BIGINT AS paid_cents,
    paid_cents - billed_cents AS difference_cents,
    CASE
        WHEN NOT bool_or(is_bill) THEN 'no_items'
        WHEN bool_and(is_bill) THEN 'no_payment'
        WHEN count(cents) < count(*) THEN 'unreadable'
        WHEN abs(difference_cents) <= 1 THEN 'matched'
        WHEN difference_cents > 0 THEN 'overpaid'
        ELSE 'underpaid'
    END AS outcome
FROM (
    SELECT *, try_cast(regexp_extract(text, '^-?\d+(\.\d+)?$') AS DECIMAL(30, 2)) * 100 AS cents
    FROM amounts
)
GROUP BY order_id
