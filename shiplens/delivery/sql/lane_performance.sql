-- Speed, lateness and freight per pair of seller state and customer state.
-- uses: routed_shipments
SELECT
    seller_state,
    customer_state,
    count(*) AS shipments,
    quantile_cont(delivery_days, 0.5) AS median_days,
    quantile_cont(delivery_days, 0.9) AS p90_days,
    avg((latency_days > 0)::INT) AS late_share,
    sum(freight) / sum(amount) AS freight_ratio
FROM routed_shipments
GROUP BY ALL
