SELECT partition_no, msg_offset, value, order_id,
    CASE
        WHEN payload IS NULL THEN 'malformed'
        WHEN order_id IS NULL THEN 'no_id'
        WHEN order_id IN (SELECT order_id FROM {order_messages}) THEN 'delivered'
        WHEN row_number() OVER (PARTITION BY order_id ORDER BY broker_ts DESC, partition_no DESC, msg_offset DESC) > 1
            THEN 'superseded'
        ELSE 'resend'
    END AS outcome
FROM (SELECT *, payload ->> 'OrderID' AS order_id FROM {messages} WHERE topic = 'orders_dlq')
