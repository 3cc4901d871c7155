WITH
-- include: validation/parsed_records.sql
, routes (event_type, expected_topic, key_member) AS (
    VALUES ('user_activity', 'events.user_activity.v1', 'user_id'),
           ('order_event', 'events.orders.v1', 'order_id'),
           ('payment_event', 'events.payments.v1', 'order_id'),
           ('device_telemetry', 'events.device_telemetry.v1', 'device_id')
)
FROM (
    SELECT topic, partition_no, record_offset, unnest([
        if(expected_topic IS NULL, 'unknown_type', NULL),
        if(expected_topic <> topic, 'wrong_topic', NULL),
        if(record_key = strings['partition_key'], NULL, 'record_key'),
        if(expected_topic IS NULL OR strings[key_member] = strings['partition_key'], NULL, 'domain_key')
    ]) AS problem, expected_topic
    FROM parsed LEFT JOIN routes ON event_type = strings['event_type'] WHERE doc IS NOT NULL
) WHERE problem IS NOT NULL
