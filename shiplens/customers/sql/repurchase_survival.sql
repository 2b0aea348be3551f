-- The Kaplan-Meier curve of days to a second purchase.
-- uses: purchases
WITH people AS (
    SELECT
        len(dates) > 1 AS came_back,
        ifnull(dates[2], (SELECT max(purchase_date) FROM purchases)) - dates[1] AS days_elapsed
    FROM (SELECT list_sort(list(purchase_date)) AS dates FROM purchases GROUP BY customer_unique_id)
),
steps AS (
    SELECT
        days_elapsed,
        (SELECT count(*) FROM people AS others WHERE others.days_elapsed >= people.days_elapsed)
            AS at_risk,
        count(*) AS repurchased
    FROM people
    WHERE came_back
    GROUP BY days_elapsed
)
SELECT *, product(1 - repurchased / at_risk) OVER (ORDER BY days_elapsed) AS not_yet_share
FROM steps
