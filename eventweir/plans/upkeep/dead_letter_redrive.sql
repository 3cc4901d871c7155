WITH
-- include: validation/first_sent_records.sql
, letters AS (
    SELECT record_id, coalesce(string_agg(DISTINCT rule_now, ',' ORDER BY rule_now), '') AS broken_rules
    FROM (
        SELECT record_id,
               CASE WHEN path <> 'tenant' THEN rule
                    WHEN json_type(doc, '$.tenant') NOT IN ('VARCHAR', 'NULL') THEN 'type' END AS rule_now
        FROM faults JOIN records USING (record_id))
    GROUP BY record_id
), members AS (
    SELECT *, if(broken_rules = '', doc ->> 'event_id', NULL) AS event_id,
           if(broken_rules = '', doc ->> 'tenant', NULL) AS tenant
    FROM letters JOIN records USING (record_id)
)
SELECT topic, partition_no, record_offset,
       CASE WHEN broken_rules <> '' THEN 'still_invalid'
            WHEN kept.doc IS NULL AND row_number() OVER (
                PARTITION BY topic, event_id ORDER BY record_time, partition_no, record_offset) = 1
            THEN 'recovered' ELSE 'duplicate' END AS outcome,
       broken_rules, event_id, tenant
FROM members LEFT JOIN kept USING (topic, event_id)
