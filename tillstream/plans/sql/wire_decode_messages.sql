SELECT topic, partition_no, msg_offset, decoded,
    CASE
        WHEN coalesce(value, '') = '' THEN 'empty'
        WHEN payload IS NULL THEN 'malformed'
        WHEN payload = value THEN 'once'
        ELSE 'twice'
    END AS wire_form
FROM {messages}
