WITH
-- include: validation/record_faults.sql
, produced AS (
    SELECT *, coalesce(strings['producer_version'], '(none)') AS producer_version,
           count(*) OVER (PARTITION BY topic, producer_version) AS all_records
    FROM parsed
)
SELECT topic, producer_version, generic_path AS field_path, rule, count(*) AS violations,
       count(DISTINCT record_id) AS records,
       count(DISTINCT record_id) / min(all_records) AS record_share,
       min(record_time) AS first_seen, max(record_time) AS last_seen
FROM faults JOIN produced USING (record_id)
GROUP BY topic, producer_version, generic_path, rule
