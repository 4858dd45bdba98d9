WITH items AS {item_messages},
offline AS (
    SELECT order_item_id, item_id, total_price, broker_ts AS item_ts
    FROM items
    WHERE order_id = '00000000-0000-4000-8000-000000000000' AND order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY broker_ts, partition_no, msg_offset) = 1
),
candidates AS (
    SELECT order_id, country, global_id, total_amount, broker_ts
    FROM {order_messages} ANTI JOIN items USING (order_id)
    WHERE order_id <> '00000000-0000-4000-8000-000000000000'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY broker_ts, partition_no, msg_offset) = 1
),
linked AS (
    SELECT order_item_id, item_id, total_price, order_id, country, global_id, total_amount
    FROM offline LEFT JOIN candidates ON broker_ts BETWEEN item_ts - INTERVAL 1 SECOND AND item_ts
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY broker_ts DESC, order_id) = 1
)
SELECT *,
    CASE WHEN order_id IS NOT NULL THEN coalesce(sum(total_price) OVER (PARTITION BY order_id), 0) END AS linked_total,
    CASE
        WHEN order_id IS NULL THEN 'unmatched'
        WHEN abs(total_amount - linked_total) < 0.005 THEN 'confirmed'
        ELSE 'doubtful'
    END AS status
FROM linked
