-- Days, lateness score and freight ratio of each delivered order row that is no outlier.
-- uses: judged_deliveries, stg_order_items
SELECT
    order_id,
    customer_id,
    purchase_ts AS order_purchase_ts_utc,
    delivered_ts AS order_delivered_customer_ts_utc,
    estimated_ts AS order_estimated_delivery_ts_utc,
    delivery_days::DOUBLE AS delivery_days_actual,
    promised::DOUBLE AS delivery_days_estimated,
    latency_days::DOUBLE AS latency_days,
    if(promised > 0, 1 - if(latency_days < 0, 0, latency_days) / promised, NULL) AS latency_score,
    freight / amount AS freight_ratio,
    amount AS items_price_total,
    freight AS freight_total
FROM (SELECT *, estimated_ts::DATE - purchase_date AS promised FROM judged_deliveries)
LEFT JOIN (
    SELECT order_id, sum(price) AS amount, sum(freight_value) AS freight
    FROM stg_order_items
    GROUP BY ALL
) USING (order_id)
WHERE NOT is_outlier
