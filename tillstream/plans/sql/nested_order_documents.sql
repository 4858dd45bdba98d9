WITH lists AS (
    SELECT order_id,
        list(
            struct_pack(order_item_id, item_id, item_name, quantity, unit_price, total_price)
            ORDER BY order_item_id NULLS FIRST, item_id NULLS FIRST, item_name NULLS FIRST,
                quantity NULLS FIRST, unit_price NULLS FIRST, total_price NULLS FIRST
        ) AS entries
    FROM (SELECT DISTINCT * FROM order_items)
    GROUP BY order_id
)
SELECT o.*, coalesce(len(entries), 0)::INTEGER AS line_count, coalesce(entries, []) AS lines
FROM (SELECT DISTINCT * FROM store_orders WHERE order_id IS NOT NULL) o LEFT JOIN lists USING (order_id)
