WITH o AS {dated_orders},
sales AS (
    SELECT country, order_day, count(*) AS order_count,
        cast_to_type(coalesce(sum(total_amount), 0), min(total_amount)) AS revenue,
        count(DISTINCT store_id) AS active_stores
    FROM o
    GROUP BY ALL
),
methods AS (
    SELECT country, order_day, first(payment_method ORDER BY n DESC, payment_method) AS top_payment_method
    FROM (SELECT country, order_day, payment_method, count(payment_method) AS n FROM o GROUP BY ALL)
    GROUP BY ALL
),
items AS (
    SELECT country, order_day, sum(n) AS units, first(item_id ORDER BY n DESC, item_id) AS top_item_id
    FROM (
        SELECT country, order_day, item_id, sum(quantity) AS n
        FROM order_items JOIN (SELECT DISTINCT order_id, country, order_day FROM o) USING (order_id)
        WHERE item_id IS NOT NULL AND quantity IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT s.*, coalesce(units, 0)::BIGINT AS units, top_item_id, top_payment_method
FROM sales s
LEFT JOIN methods m ON m.country IS NOT DISTINCT FROM s.country AND m.order_day = s.order_day
LEFT JOIN items i ON i.country IS NOT DISTINCT FROM s.country AND i.order_day = s.order_day
