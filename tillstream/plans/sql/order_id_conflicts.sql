WITH repeated AS (
    SELECT 'store_orders' AS source_table, order_id AS record_id, count(*) AS row_count,
        count(DISTINCT o) AS versions,
        concat_ws(
            ',',
            CASE WHEN count(DISTINCT [order_date]) > 1 THEN 'order_date' END,
            CASE WHEN count(DISTINCT [store_id]) > 1 THEN 'store_id' END,
            CASE WHEN count(DISTINCT [global_id]) > 1 THEN 'global_id' END,
            CASE WHEN count(DISTINCT [country]) > 1 THEN 'country' END,
            CASE WHEN count(DISTINCT [payment_method]) > 1 THEN 'payment_method' END,
            CASE WHEN count(DISTINCT [total_amount]) > 1 THEN 'total_amount' END
        ) AS differing_columns
    FROM store_orders o
    GROUP BY order_id
    UNION ALL
    SELECT 'order_items', order_item_id, count(*), count(DISTINCT i),
        concat_ws(
            ',',
            CASE WHEN count(DISTINCT [order_id]) > 1 THEN 'order_id' END,
            CASE WHEN count(DISTINCT [item_id]) > 1 THEN 'item_id' END,
            CASE WHEN count(DISTINCT [item_name]) > 1 THEN 'item_name' END,
            CASE WHEN count(DISTINCT [quantity]) > 1 THEN 'quantity' END,
            CASE WHEN count(DISTINCT [unit_price]) > 1 THEN 'unit_price' END,
            CASE WHEN count(DISTINCT [total_price]) > 1 THEN 'total_price' END
        )
    FROM order_items i
    GROUP BY order_item_id
)
SELECT source_table, record_id, row_count, versions,
    CASE WHEN versions = 1 THEN 'redelivered' ELSE 'reused' END AS kind, differing_columns
FROM repeated
WHERE record_id IS NOT NULL AND row_count > 1
