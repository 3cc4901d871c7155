WITH
-- include: validation/parsed_records.sql
SELECT 'bronze_' || split_part(topic, '.', 2) || '_events' AS bronze_table,
       topic, partition_no, record_offset, record_time, record_key, record_value,
       strings['event_id'] AS event_id, strings['event_type'] AS event_type,
       CASE WHEN regexp_full_match(strings['event_time'], instant_format)
            THEN timezone('UTC', TRY_CAST(strings['event_time'] AS TIMESTAMPTZ)) END AS event_time,
       coalesce(event_time, record_time)::DATE AS event_date
FROM parsed
WHERE topic IN ('events.user_activity.v1', 'events.orders.v1', 'events.payments.v1',
                'events.device_telemetry.v1')
