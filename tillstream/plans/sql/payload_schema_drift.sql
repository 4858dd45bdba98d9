WITH entries AS (
    SELECT topic, broker_ts, entry.key AS json_key, entry.type AS kind
    FROM {messages}, json_each(payload) AS entry
    WHERE topic IN ('orders', 'orderitems')
    QUALIFY row_number() OVER (PARTITION BY topic, partition_no, msg_offset, entry.key ORDER BY entry.id DESC) = 1
)
SELECT topic, json_key,
    CASE kind
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'integer'
        WHEN 'UBIGINT' THEN 'integer'
        WHEN 'DOUBLE' THEN 'float'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS message_count, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen,
    json_key IN CASE topic
        WHEN 'orders' THEN ['OrderID', 'OrderDate', 'StoreID', 'GlobalID', 'Country', 'PaymentMethod', 'TotalAmount']
        ELSE ['OrderItemID', 'OrderID', 'ItemID', 'ItemName', 'Quantity', 'UnitPrice', 'TotalPrice']
    END AS in_schema
FROM entries
GROUP BY ALL
