WITH charges AS (
    SELECT *, coalesce(order_ts - lag(order_ts) OVER alike > INTERVAL 60 SECOND, true) AS opens
    FROM {dated_orders}
    WHERE total_amount > 0 AND order_id IS NOT NULL AND country IS NOT NULL AND store_id IS NOT NULL
        AND payment_method IS NOT NULL
    WINDOW alike AS (PARTITION BY country, store_id, payment_method, total_amount ORDER BY order_ts)
),
runs AS (
    SELECT *, sum(opens::INTEGER) OVER alike AS run
    FROM charges
    WINDOW alike AS (PARTITION BY country, store_id, payment_method, total_amount ORDER BY order_ts)
)
SELECT country, store_id, payment_method, total_amount, min(order_ts) AS first_ts, max(order_ts) AS last_ts,
    count(DISTINCT order_id) AS order_count, first(order_id ORDER BY order_ts, order_id) AS first_order_id,
    total_amount * (order_count - 1) AS excess_amount
FROM runs
GROUP BY country, store_id, payment_method, total_amount, run
HAVING order_count > 1
