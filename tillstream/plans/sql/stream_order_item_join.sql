SELECT i.order_id, order_item_id, item_id, quantity, total_price, i.broker_ts AS item_ts, country, global_id,
    payment_method, o.broker_ts AS order_ts
FROM {item_messages} i
LEFT JOIN {order_messages} o
    ON i.order_id = o.order_id AND abs(epoch_us(i.broker_ts) - epoch_us(o.broker_ts)) <= 3600000000
WHERE i.order_id IS NOT NULL
