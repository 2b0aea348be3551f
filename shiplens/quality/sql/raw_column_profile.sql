-- Nulls, distinct values, length and the most frequent value of each main raw column.
-- uses: raw_cells
SELECT
    table_name,
    column_name,
    count(*) FILTER (is_cell) AS row_count,
    count(*) FILTER (is_cell AND text IS NULL) AS null_count,
    count(DISTINCT text) AS distinct_count,
    max(length(text)) AS max_length,
    first(text ORDER BY frequency DESC, text) AS top_value,
    max(frequency) AS top_count
FROM (
    SELECT *, count(text) OVER (PARTITION BY table_name, column_name, text) AS frequency
    FROM raw_cells
    WHERE table_name IN ('raw_orders', 'raw_order_items', 'raw_customers', 'raw_order_reviews')
)
GROUP BY ALL
