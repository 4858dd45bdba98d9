WITH latest AS (
    SELECT order_id, order_date, store_id, global_id, country, payment_method, total_amount
    FROM {order_messages}
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY broker_ts DESC, partition_no DESC, msg_offset DESC) = 1
)
SELECT *, CASE WHEN order_id IN (SELECT order_id FROM store_orders) THEN 'updated' ELSE 'inserted' END AS merge_action
FROM latest
UNION ALL
SELECT * REPLACE (store_id::VARCHAR AS store_id, total_amount::DOUBLE AS total_amount), 'kept'
FROM store_orders ANTI JOIN latest USING (order_id)
