SELECT group_id, topic, partition_no, max(msg_offset) + 1 AS end_offset,
    count(*) FILTER (msg_offset >= next_offset) AS unread_messages,
    coalesce(sum(octet_length(msg_value)) FILTER (msg_offset >= next_offset), 0)::BIGINT AS unread_bytes,
    make_timestamp(min(epoch_us(broker_ts)) FILTER (msg_offset >= next_offset)) AS oldest_unread,
    CASE
        WHEN end_offset IS NULL THEN 'empty'
        WHEN next_offset < min(msg_offset) THEN 'expired'
        WHEN next_offset > end_offset THEN 'ahead'
        WHEN next_offset = end_offset THEN 'current'
        ELSE 'behind'
    END AS status
FROM consumer_offsets LEFT JOIN broker_log USING (topic, partition_no)
GROUP BY group_id, topic, partition_no, next_offset
