WITH o AS (
    SELECT order_id, total_amount, broker_ts
    FROM {order_messages}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY broker_ts, partition_no, msg_offset) = 1
),
lines AS (
    SELECT *
    FROM {item_messages}
    WHERE order_item_id IS NOT NULL AND total_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY broker_ts, partition_no, msg_offset) = 1
),
i AS (SELECT order_id, count(*) AS n, sum(total_price) AS worth, max(broker_ts) AS broker_ts FROM lines GROUP BY ALL)
SELECT order_id, total_amount, coalesce(n, 0) AS item_count, coalesce(worth, 0) AS items_total,
    CASE
        WHEN o.broker_ts IS NULL THEN 'no_order'
        WHEN n IS NULL THEN 'no_items'
        WHEN total_amount IS NULL THEN 'no_total'
        WHEN abs(worth - total_amount) < 0.005 THEN 'complete'
        WHEN worth < total_amount THEN 'short'
        ELSE 'over'
    END AS status,
    CASE WHEN status = 'complete' THEN greatest(o.broker_ts, i.broker_ts) END AS completed_at
FROM o FULL JOIN i USING (order_id)
WHERE order_id IS NOT NULL
