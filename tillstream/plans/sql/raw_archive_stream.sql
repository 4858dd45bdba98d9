SELECT topic, '/' || topic || '/' || epoch(date_trunc('hour', broker_ts))::BIGINT AS directory,
    replace(replace(decoded, chr(13), ' '), chr(10), ' ') AS line
FROM {messages}
WHERE topic IN ('orders', 'orderitems') AND decoded <> ''
