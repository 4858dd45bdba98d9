SELECT window_start, country, payment_method, count(*) AS order_count, coalesce(sum(total_amount), 0) AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY window_start, country) AS order_share
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, broker_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM {order_messages}
)
GROUP BY window_start, country, payment_method
