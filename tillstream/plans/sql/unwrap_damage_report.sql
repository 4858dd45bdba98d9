WITH sent AS (SELECT * FROM {messages} WHERE topic IN ('orders', 'orderitems') AND payload IS NOT NULL),
both_ways AS (
    SELECT 'exact' AS way, topic, partition_no, msg_offset, payload FROM sent
    UNION ALL BY NAME
    SELECT 'stripped' AS way, *, {stripping} FROM (SELECT topic, partition_no, msg_offset, value FROM sent)
),
readings AS (
    SELECT way, topic, partition_no, msg_offset, payload, order_id,
        ['OrderID', 'OrderDate', 'StoreID', 'GlobalID', 'Country', 'PaymentMethod', 'TotalAmount'] AS keys,
        [order_id, order_date, store_id, global_id, country, payment_method, total_amount::VARCHAR] AS fields
    FROM (SELECT *, {order_fields} FROM both_ways WHERE topic = 'orders')
    UNION ALL
    SELECT way, topic, partition_no, msg_offset, payload, order_id,
        ['OrderItemID', 'OrderID', 'ItemID', 'ItemName', 'Quantity', 'UnitPrice', 'TotalPrice'],
        [order_item_id, order_id, item_id, item_name, quantity::VARCHAR, unit_price::VARCHAR, total_price::VARCHAR]
    FROM (SELECT *, {item_fields} FROM both_ways WHERE topic = 'orderitems')
),
compared AS (
    SELECT topic, partition_no, msg_offset, e.order_id, s.payload IS NULL AS lost,
        [e.keys[i] FOR i IN range(1, 8) IF e.fields[i] IS DISTINCT FROM s.fields[i]] AS changed
    FROM readings e JOIN readings s USING (topic, partition_no, msg_offset)
    WHERE e.way = 'exact' AND s.way = 'stripped'
)
SELECT topic, partition_no, msg_offset, order_id, CASE WHEN lost THEN 'lost' ELSE 'altered' END AS damage,
    CASE WHEN NOT lost THEN array_to_string(changed, ',') END AS changed_fields
FROM compared
WHERE lost OR len(changed) > 0
