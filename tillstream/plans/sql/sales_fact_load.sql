WITH chosen AS (
    SELECT *
    FROM {dated_orders}
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY order_ts DESC, country DESC NULLS LAST, store_id DESC NULLS LAST, payment_method DESC NULLS LAST
    ) = 1
)
SELECT order_item_id, order_id, item_id, quantity, total_price, order_ts, order_day, country, store_id,
    payment_method, store_key, sales_region, menu.item_name AS menu_name
FROM (SELECT DISTINCT * FROM order_items)
JOIN chosen USING (order_id)
LEFT JOIN stores USING (country, store_id)
LEFT JOIN menu USING (item_id)
