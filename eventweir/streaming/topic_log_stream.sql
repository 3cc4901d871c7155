SELECT topic, partition_no, record_offset, timezone('UTC', record_time) AS record_time,
       'EVENT_RECEIVED: ' || record_value AS log_line
FROM topic_records
WHERE topic IN ('events.user_activity.v1', 'events.orders.v1', 'events.payments.v1',
                'events.device_telemetry.v1')
