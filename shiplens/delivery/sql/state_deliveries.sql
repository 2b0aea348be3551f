-- Deliveries to known customers whose days can be told.
-- uses: deliveries
SELECT * FROM deliveries JOIN raw_customers USING (customer_id) WHERE delivery_days IS NOT NULL
