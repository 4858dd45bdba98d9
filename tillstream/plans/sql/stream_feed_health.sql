SELECT topic, time_bucket(INTERVAL 15 MINUTE, broker_ts) AS window_start, count(*) AS message_count,
    coalesce(sum(value_bytes), 0)::BIGINT AS value_bytes, count(*) - count(payload) AS malformed_count,
    malformed_count / message_count AS malformed_share, malformed_count * 100 > message_count AS alert
FROM {messages}
GROUP BY topic, window_start
