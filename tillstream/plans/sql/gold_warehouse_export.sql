SELECT 'orders' AS warehouse_table, * REPLACE (store_id::VARCHAR AS store_id, total_amount::DOUBLE AS total_amount)
FROM store_orders
UNION ALL BY NAME
SELECT 'orderitems' AS warehouse_table, * REPLACE (item_id::VARCHAR AS item_id, total_price::DOUBLE AS total_price)
FROM order_items
