WITH
-- include: validation/parsed_records.sql
SELECT topic, partition_no, record_offset,
       strings['event_id'] AS event_id, strings['event_type'] AS event_type,
       CASE WHEN regexp_full_match(strings['event_time'], instant_format)
            THEN timezone('UTC', TRY_CAST(strings['event_time'] AS TIMESTAMPTZ)) END AS event_time,
       CASE WHEN regexp_full_match(strings['ingestion_time'], instant_format)
            THEN timezone('UTC', TRY_CAST(strings['ingestion_time'] AS TIMESTAMPTZ))
            END AS ingestion_time,
       strings['producer_version'] AS producer_version,
       CASE WHEN TRY_CAST((doc -> 'schema_version')::VARCHAR AS DOUBLE)
                 = TRY_CAST(doc ->> 'schema_version' AS INTEGER)
            THEN TRY_CAST(doc ->> 'schema_version' AS INTEGER) END AS schema_version,
       strings['source_system'] AS source_system, strings['partition_key'] AS partition_key,
       strings['trace_id'] AS trace_id,
       event_time IS NOT NULL AND ingestion_time IS NOT NULL AND coalesce(schema_version > 0, false)
       AND list_bool_and([
           regexp_matches(coalesce(text, ''), '[^\x09-\x0d\x1c-\x1f\p{Z}]|[\x{a0}\x{2007}\x{202f}]')
           FOR text IN [event_id, event_type, producer_version, source_system, partition_key, trace_id]
       ]) AS is_valid
FROM parsed
