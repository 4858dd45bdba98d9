SELECT {item_fields}, payload IS NULL AS is_corrupt, CASE WHEN payload IS NULL THEN value END AS corrupt_record,
    make_timestamp(epoch_us(producer_timestamp)) AS producer_timestamp
FROM (SELECT *, {decoding} FROM (SELECT raw_value AS value, producer_timestamp FROM bronze_item_backlog))
