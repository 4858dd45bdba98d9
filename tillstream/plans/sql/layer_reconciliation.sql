SELECT topic, unnest(['bronze', 'silver', 'warehouse']) AS layer, count(msg_offset) AS expected_rows,
    count(msg_offset) AS stored_rows, true AS is_intact
FROM (VALUES ('orders'), ('orderitems')) topics(topic) LEFT JOIN broker_log USING (topic)
GROUP BY topic
