SELECT country, global_id, count(*) AS order_count, coalesce(sum(total_amount), 0) AS revenue,
    avg(total_amount) AS mean_order_value, max(broker_ts) AS last_message_ts
FROM {order_messages}
GROUP BY ALL
