WITH steps AS (
    SELECT *, msg_offset - lag(msg_offset) OVER w - 1 AS skipped, broker_ts < lag(broker_ts) OVER w AS went_back
    FROM broker_log
    WINDOW w AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
)
SELECT topic, partition_no, count(*) AS message_count,
    count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) FILTER (skipped > 0) AS gap_count,
    coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
    coalesce(max(skipped), 0) AS largest_gap,
    count(*) FILTER (went_back) AS out_of_order
FROM steps
GROUP BY topic, partition_no
