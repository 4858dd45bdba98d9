SELECT item_id, coalesce(n.item_name, m.item_name) AS item_name, coalesce(n.price, m.price) AS price,
    m.price AS old_price,
    CASE
        WHEN m.price IS NULL THEN 'inserted'
        WHEN n.price IS NULL THEN 'kept'
        WHEN n.price = m.price AND n.item_name = m.item_name THEN 'unchanged'
        ELSE 'updated'
    END AS merge_action
FROM menu m FULL JOIN {next_menu} n USING (item_id)
