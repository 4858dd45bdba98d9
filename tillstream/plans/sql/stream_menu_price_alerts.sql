SELECT partition_no, msg_offset, order_id, i.item_id, unit_price, price AS menu_price,
    quantity * (unit_price::BIGINT - price) AS price_gap,
    CASE
        WHEN price IS NULL THEN 'unknown_item'
        WHEN unit_price IS NULL THEN 'no_price'
        WHEN unit_price > price THEN 'overcharged'
        WHEN unit_price < price THEN 'undercharged'
    END AS alert
FROM {item_messages} i LEFT JOIN menu ON menu.item_id::VARCHAR = i.item_id
WHERE alert IS NOT NULL
