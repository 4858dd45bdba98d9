SELECT 'bronze_' || topic AS bronze_table, value, broker_ts AS producer_timestamp
FROM {messages}
WHERE topic IN ('orders', 'orderitems')
