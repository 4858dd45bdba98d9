SELECT order_item_id, order_id, till_lines.item_id, item_name, quantity, price AS unit_price,
    quantity::BIGINT * price AS total_price, menu.item_id IS NOT NULL AS on_menu
FROM till_lines LEFT JOIN menu USING (item_id)
