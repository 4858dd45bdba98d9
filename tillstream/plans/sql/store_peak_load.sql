WITH loads AS (
    SELECT *,
        count(*) OVER (
            PARTITION BY country, store_id ORDER BY order_ts
            RANGE BETWEEN CURRENT ROW AND INTERVAL 899 SECOND FOLLOWING
        ) AS orders_in_span
    FROM (SELECT DISTINCT order_id, country, store_id, order_ts, order_day FROM {dated_orders})
    WHERE order_id IS NOT NULL AND country IS NOT NULL AND store_id IS NOT NULL
)
SELECT country, store_id, order_day, count(*) AS order_count, max(orders_in_span) AS peak_orders,
    first(order_ts ORDER BY orders_in_span DESC, order_ts) AS peak_start
FROM loads
GROUP BY ALL
