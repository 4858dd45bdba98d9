SELECT group_id, topic, partition_no, msg_offset, value
FROM {messages} JOIN consumer_offsets USING (topic, partition_no)
WHERE msg_offset >= next_offset
