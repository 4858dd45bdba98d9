WITH batches AS (
    SELECT topic, partition_no, msg_offset // 500 AS batch_no, count(*) AS record_count,
        epoch(date_trunc('second', max(broker_ts)))::BIGINT AS latest,
        string_agg(decoded, chr(10) ORDER BY msg_offset) AS body
    FROM {messages}
    WHERE topic IN ('orders', 'orderitems') AND decoded <> ''
    GROUP BY ALL
)
SELECT topic, partition_no, batch_no, record_count, '/' || topic || '/' || latest AS directory,
    'part-' || left(sha256(latest || '-' || partition_no || '-' || batch_no), 15) || '.json' AS file_name, body
FROM batches
