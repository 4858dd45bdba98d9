SELECT *, (row_number() OVER (PARTITION BY country ORDER BY units DESC, item_id))::INTEGER AS item_rank
FROM (
    SELECT country, item_id, coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(total_price), 0)::BIGINT AS revenue
    FROM order_items JOIN (SELECT DISTINCT order_id, country FROM store_orders) USING (order_id)
    WHERE item_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY item_rank <= 10
