SELECT country, window_start, count(*) FILTER (NOT late) AS order_count,
    coalesce(sum(total_amount) FILTER (NOT late), 0) AS revenue, count(*) FILTER (late) AS late_count
FROM (
    SELECT *, date_trunc('hour', order_ts) AS window_start, broker_ts > window_start + INTERVAL 90 MINUTE AS late
    FROM {order_messages}
    WHERE order_ts IS NOT NULL
)
GROUP BY ALL
