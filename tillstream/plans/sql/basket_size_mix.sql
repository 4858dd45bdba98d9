WITH sized AS (
    SELECT country, order_id, count(i.order_id) AS line_count, coalesce(sum(quantity), 0) AS units,
        coalesce(sum(total_price), 0) AS worth
    FROM (SELECT DISTINCT country, order_id FROM store_orders WHERE order_id IS NOT NULL)
    LEFT JOIN (SELECT DISTINCT * FROM order_items) i USING (order_id)
    GROUP BY ALL
)
SELECT country, line_count, count(*) AS order_count,
    count(*) / sum(count(*)) OVER (PARTITION BY country) AS order_share,
    avg(units) AS mean_units, avg(worth) AS mean_value
FROM sized
GROUP BY country, line_count
