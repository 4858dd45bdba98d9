SELECT DISTINCT order_id, order_date, store_id, global_id, country, payment_method, total_amount
FROM {order_messages}
WHERE order_id IS NOT NULL
