WITH checked AS (
    SELECT topic, partition_no, msg_offset, value, payload,
        payload ->> ['OrderID', 'OrderDate', 'StoreID', 'GlobalID', 'Country', 'PaymentMethod', 'TotalAmount']
            AS sent,
        CASE
            WHEN total_amount IS NULL THEN 'wrong_type'
            WHEN order_ts IS NULL THEN 'bad_date'
            WHEN total_amount <= 0 THEN 'bad_amount'
        END AS fault
    FROM (SELECT *, {order_fields}, {order_time} FROM {messages} WHERE topic = 'orders')
    UNION ALL
    SELECT topic, partition_no, msg_offset, value, payload,
        payload ->> ['OrderItemID', 'OrderID', 'ItemID', 'ItemName', 'Quantity', 'UnitPrice', 'TotalPrice'],
        CASE
            WHEN quantity IS NULL OR unit_price IS NULL OR total_price IS NULL THEN 'wrong_type'
            WHEN quantity <= 0 OR total_price <> quantity::BIGINT * unit_price THEN 'bad_amount'
        END
    FROM (SELECT *, {item_fields} FROM {messages} WHERE topic = 'orderitems')
)
SELECT topic, partition_no, msg_offset, value,
    CASE
        WHEN coalesce(value, '') = '' THEN 'empty'
        WHEN payload IS NULL THEN 'malformed'
        WHEN list_count(sent) < 7 THEN 'missing_field'
        ELSE fault
    END AS reason
FROM checked
WHERE reason IS NOT NULL
