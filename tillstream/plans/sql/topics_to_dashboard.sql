WITH store_orders AS (
    SELECT order_id, order_date, try_cast(regexp_extract(store_id, '^[+-]?[0-9]+$') AS BIGINT) AS store_id,
        country, payment_method, total_amount
    FROM {order_messages}
),
order_items AS (
    SELECT order_id, try_cast(regexp_extract(item_id, '^[+-]?[0-9]+$') AS BIGINT) AS item_id, quantity
    FROM {item_messages}
)
SELECT * FROM ({dashboard_refresh})
