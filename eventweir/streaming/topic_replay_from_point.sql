WITH log AS (
    SELECT * REPLACE (timezone('UTC', record_time) AS record_time) FROM topic_records
), point AS (
    SELECT max(record_time) - INTERVAL 24 HOUR AS instant FROM log
), subscribed AS (
    FROM log WHERE topic IN (
        'events.user_activity.v1', 'events.orders.v1', 'events.payments.v1', 'events.device_telemetry.v1')
), saved AS (
    FROM consumer_positions WHERE timezone('UTC', sampled_at) <= (FROM point)
    QUALIFY row_number() OVER (PARTITION BY group_id, topic, partition_no ORDER BY sampled_at DESC) = 1
)
SELECT 'time' AS start_kind, '' AS group_id, * FROM subscribed
QUALIFY record_offset >= min(record_offset) FILTER (record_time >= (FROM point))
    OVER (PARTITION BY topic, partition_no)
UNION ALL
SELECT 'offsets', group_id, subscribed.*
FROM subscribed CROSS JOIN (SELECT DISTINCT group_id FROM consumer_positions)
LEFT JOIN saved USING (group_id, topic, partition_no)
WHERE coalesce(record_offset >= next_offset, true)
