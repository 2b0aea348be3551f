-- Each state's open and overdue orders on every date with a sale.
-- uses: sales
SELECT
    report_date,
    customer_state,
    count(*) AS open_orders,
    count(*) FILTER (estimated_ts::DATE <= report_date) AS overdue_orders,
    avg(report_date - purchase_date) AS avg_age_days
FROM sales
LEFT JOIN raw_customers USING (customer_id)
JOIN (SELECT DISTINCT purchase_date AS report_date FROM sales)
  ON purchase_date <= report_date AND report_date < ifnull(delivered_ts::DATE, 'infinity')
GROUP BY ALL
