WITH
-- include: validation/parsed_records.sql
SELECT strings['event_id'] AS event_id, count(*) AS records, count(DISTINCT topic) AS topics,
       count(DISTINCT record_value) AS distinct_values,
       min(record_time) AS first_time, max(record_time) AS last_time,
       if(distinct_values = 1, 'redelivered', 'conflicting') AS repeat_kind
FROM parsed WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
