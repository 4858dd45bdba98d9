SELECT country, store_id, sum(quantity)::BIGINT AS units,
    sum(quantity::BIGINT * m.price)::BIGINT AS current_revenue,
    sum(quantity::BIGINT * coalesce(n.price, m.price))::BIGINT AS next_revenue,
    next_revenue / nullif(current_revenue, 0) AS change_ratio
FROM order_items
JOIN (SELECT DISTINCT order_id, country, store_id FROM store_orders) USING (order_id)
JOIN menu m USING (item_id)
LEFT JOIN {next_menu} n USING (item_id)
WHERE quantity IS NOT NULL
GROUP BY country, store_id
