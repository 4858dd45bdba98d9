WITH marked AS (
    SELECT *, coalesce(broker_ts - lag(broker_ts) OVER in_order > INTERVAL 30 MINUTE, true) AS opens
    FROM {order_messages}
    WHERE country IS NOT NULL AND global_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY country, global_id ORDER BY broker_ts)
)
SELECT country, global_id, min(broker_ts) AS session_start, max(broker_ts) AS session_end,
    count(*) AS order_count, coalesce(sum(total_amount), 0) AS revenue
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY country, global_id ORDER BY broker_ts) AS spell FROM marked)
GROUP BY country, global_id, spell
