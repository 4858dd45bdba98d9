WITH cells AS (
    SELECT 'store_orders' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM store_orders) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'order_items', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_items) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
),
all_columns AS (
    SELECT 'store_orders' AS source_table, column_name FROM (DESCRIBE store_orders)
    UNION ALL
    SELECT 'order_items', column_name FROM (DESCRIBE order_items)
),
counted AS (SELECT *, count(value) OVER (PARTITION BY source_table, column_name, value) AS n FROM cells)
SELECT source_table, column_name, count(n) AS row_count, count(n) - count(value) AS null_count,
    count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
    max(length(value))::INTEGER AS max_length, first(value ORDER BY n DESC, value) AS top_value,
    coalesce(max(n), 0) AS top_count
FROM all_columns LEFT JOIN counted USING (source_table, column_name)
GROUP BY ALL
