SELECT topic, partition_no, msg_offset, value, broker_ts AS producer_timestamp,
    topic IN ('orders', 'orderitems') AS routed
FROM {messages}
WHERE regexp_full_match(topic, 'order.*')
