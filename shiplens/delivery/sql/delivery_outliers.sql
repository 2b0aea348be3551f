-- Delivered order rows above the national three-sigma cutoff.
-- uses: judged_deliveries
SELECT
    order_id,
    delivery_days::DOUBLE AS delivery_days_actual,
    mean_days,
    stddev_days,
    mean_days + 3 * stddev_days AS cutoff_days,
    (delivery_days - mean_days) / stddev_days AS z_score
FROM judged_deliveries
WHERE is_outlier
