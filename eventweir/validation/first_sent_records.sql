-- include: validation/record_faults.sql
, kept AS (
    SELECT topic, doc, doc ->> 'event_id' AS event_id, doc ->> 'event_type' AS event_type,
           timezone('UTC', TRY_CAST(doc ->> 'event_time' AS TIMESTAMPTZ)) AS event_time,
           timezone('UTC', TRY_CAST(doc ->> 'ingestion_time' AS TIMESTAMPTZ)) AS ingestion_time,
           doc ->> 'producer_version' AS producer_version,
           TRY_CAST(doc ->> 'schema_version' AS INTEGER) AS schema_version,
           doc ->> 'source_system' AS source_system, doc ->> 'partition_key' AS partition_key,
           doc ->> 'trace_id' AS trace_id
    FROM records ANTI JOIN faults USING (record_id)
    QUALIFY row_number() OVER (
        PARTITION BY topic, event_id ORDER BY record_time, partition_no, record_offset) = 1
)
