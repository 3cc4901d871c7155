SELECT group_id, p.topic, p.partition_no, timezone('UTC', p.sampled_at) AS sampled_at,
       count(record_offset) AS lag_records,
       coalesce(sum(strlen(record_value)), 0)::BIGINT AS lag_bytes,
       timezone('UTC', arg_min(record_time, record_offset)) AS head_time,
       (epoch_us(p.sampled_at) - epoch_us(head_time)) / 1e6 AS lag_seconds
FROM consumer_positions AS p
LEFT JOIN topic_records AS r ON r.topic = p.topic AND r.partition_no = p.partition_no
    AND record_offset >= coalesce(next_offset, record_offset) AND record_offset < end_offset
GROUP BY group_id, p.topic, p.partition_no, p.sampled_at
