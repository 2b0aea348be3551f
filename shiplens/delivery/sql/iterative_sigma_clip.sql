-- Each state's delivery days, trimmed above three sigma until nothing more is removed.
-- uses: state_deliveries
WITH RECURSIVE trims (customer_state, rounds, total, kept) AS (
    SELECT customer_state, 0::BIGINT, count(*), list(delivery_days)
    FROM state_deliveries
    GROUP BY customer_state
    UNION ALL
    SELECT customer_state, rounds + 1, total, [days FOR days IN kept IF days <= cutoff]
    FROM (SELECT *, list_avg(kept) + 3 * list_stddev_samp(kept) AS cutoff FROM trims)
    WHERE list_max(kept) > cutoff
)
SELECT
    customer_state,
    rounds,
    len(kept) AS kept_orders,
    total - len(kept) AS removed_orders,
    list_avg(kept) AS mean_days,
    list_stddev_samp(kept) AS stddev_days,
    list_max(kept) AS max_days
FROM trims
QUALIFY rounds = max(rounds) OVER (PARTITION BY customer_state)
