SELECT item_id, count(price) > 0 AS on_menu, count(sold) AS line_count,
    count(*) FILTER (i.item_name <> m.item_name) AS name_mismatches,
    count(*) FILTER (unit_price <> price) AS price_mismatches,
    count(*) FILTER (total_price <> quantity::BIGINT * unit_price) AS total_mismatches,
    count(sold) FILTER (coalesce(quantity, 0) NOT IN (1, 2, 3)) AS odd_quantities,
    coalesce(sum(quantity * (unit_price::BIGINT - price)), 0)::BIGINT AS price_gap
FROM (SELECT *, true AS sold FROM order_items) i FULL JOIN menu m USING (item_id)
GROUP BY ALL
