WITH delays AS (
    SELECT country, global_id, (epoch(date_trunc('second', broker_ts)) - epoch(order_ts))::BIGINT AS delay
    FROM {order_messages}
    WHERE order_ts IS NOT NULL
)
SELECT country, global_id, count(*) AS message_count,
    count(*) FILTER (delay < 0) AS early_count,
    count(*) FILTER (delay > 3600) AS over_hour_count,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay,
    max(delay) AS max_delay
FROM delays
GROUP BY country, global_id
