-- Every value of the larger raw tables beside its column's name, nulls included. Each column also
-- has one row that is no cell, so that the columns of an empty table are listed too.
SELECT 'raw_orders' AS table_name, *
FROM (SELECT true AS is_cell, * FROM raw_orders UNION ALL BY NAME SELECT false AS is_cell)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE is_cell))
UNION ALL
SELECT 'raw_order_items', *
FROM (SELECT true AS is_cell, * FROM raw_order_items UNION ALL BY NAME SELECT false AS is_cell)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE is_cell))
UNION ALL
SELECT 'raw_order_payments', *
FROM (SELECT true AS is_cell, * FROM raw_order_payments UNION ALL BY NAME SELECT false AS is_cell)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE is_cell))
UNION ALL
SELECT 'raw_order_reviews', *
FROM (SELECT true AS is_cell, * FROM raw_order_reviews UNION ALL BY NAME SELECT false AS is_cell)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE is_cell))
UNION ALL
SELECT 'raw_customers', *
FROM (SELECT true AS is_cell, * FROM raw_customers UNION ALL BY NAME SELECT false AS is_cell)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE is_cell))
UNION ALL
SELECT 'raw_geolocation', *
FROM (SELECT true AS is_cell, * FROM raw_geolocation UNION ALL BY NAME SELECT false AS is_cell)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE is_cell))
