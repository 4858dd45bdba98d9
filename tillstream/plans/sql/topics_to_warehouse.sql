WITH stripped AS (SELECT topic, {stripping} FROM (SELECT topic, value FROM {messages}))
SELECT topic AS warehouse_table, {order_fields} FROM stripped WHERE topic = 'orders'
UNION ALL BY NAME
SELECT topic AS warehouse_table, {item_fields} FROM stripped WHERE topic = 'orderitems'
