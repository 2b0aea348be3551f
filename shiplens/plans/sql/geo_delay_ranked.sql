-- States numbered from the greatest to the least mean delay.
-- uses: geo_delivery_delay
SELECT row_number() OVER (ORDER BY avg_delay_days DESC, customer_state NULLS LAST) AS position, *
FROM geo_delivery_delay
