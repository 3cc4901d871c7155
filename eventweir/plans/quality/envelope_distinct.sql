WITH
-- include: operators/distinct_events.sql
SELECT domain, event_id, count(*) AS copies,
       printf('EventEnvelope{eventId=''%s'', eventType=''%s'', eventTime=%s, ingestionTime=%s, '
              || 'producerVersion=''%s'', schemaVersion=%d, sourceSystem=''%s'', '
              || 'partitionKey=''%s'', traceId=''%s''}',
              event_id, event_type, strftime(event_time, '%Y-%m-%dT%H:%M:%SZ'),
              strftime(ingestion_time, '%Y-%m-%dT%H:%M:%SZ'), producer_version, schema_version,
              source_system, partition_key, trace_id) AS envelope_text
FROM all_deliveries GROUP BY ALL
