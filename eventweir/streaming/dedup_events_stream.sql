WITH
-- include: operators/distinct_events.sql
SELECT domain, event_id, event_type, event_time, ingestion_time, partition_key, trace_id
FROM all_events
