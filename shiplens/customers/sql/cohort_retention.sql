-- How many people of each monthly cohort bought in each later month.
-- uses: purchases
WITH members AS (
    SELECT
        customer_unique_id,
        min(purchase_month) AS cohort_month,
        count(*) OVER (PARTITION BY min(purchase_month)) AS cohort_size
    FROM purchases
    GROUP BY customer_unique_id
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, purchase_month) AS months_since,
    cohort_size,
    count(DISTINCT customer_unique_id) AS active_people,
    active_people / cohort_size AS retention_rate
FROM purchases
JOIN members USING (customer_unique_id)
GROUP BY cohort_month, months_since, cohort_size
