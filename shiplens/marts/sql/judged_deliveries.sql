-- Delivered order rows beside the national baseline of delivery days.
-- uses: order_rows
SELECT
    *,
    avg(delivery_days) OVER () AS mean_days,
    stddev_samp(delivery_days) OVER () AS stddev_days,
    (delivery_days > mean_days + 3 * stddev_days) IS TRUE AS is_outlier
FROM order_rows
WHERE order_status = 'delivered'
