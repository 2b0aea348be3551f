-- Sales to a known person.
-- uses: sales
SELECT * FROM sales JOIN raw_customers USING (customer_id) WHERE customer_unique_id IS NOT NULL
