-- Delivered shipments with the addresses of seller and customer, as far as they are known.
-- uses: parcels, deliveries
SELECT *
FROM parcels
JOIN deliveries USING (order_id)
LEFT JOIN raw_sellers USING (seller_id)
LEFT JOIN raw_customers USING (customer_id)
WHERE delivery_days IS NOT NULL AND latency_days IS NOT NULL
