-- How many people returned within 180 days of a late or a punctual first delivery.
-- uses: purchases
WITH firsts AS (
    SELECT *
    FROM purchases
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY purchase_ts, order_id) = 1
),
observed AS (
    SELECT
        customer_state,
        latency_days > 0 AS first_was_late,
        EXISTS (
            FROM purchases AS other
            WHERE other.customer_unique_id = firsts.customer_unique_id
              AND other.order_id <> firsts.order_id
              AND other.purchase_date - firsts.recorded_ts::DATE BETWEEN 1 AND 180
        ) AS returned
    FROM firsts
    WHERE order_status = 'delivered'
      AND estimated_ts IS NOT NULL
      AND (SELECT max(purchase_date) FROM purchases) - recorded_ts::DATE >= 180
)
SELECT
    customer_state,
    first_was_late,
    count(*) AS people,
    count(*) FILTER (returned) AS returned_people,
    avg(returned::INT) AS return_rate
FROM observed
GROUP BY ALL
