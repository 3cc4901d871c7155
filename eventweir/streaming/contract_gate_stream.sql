WITH
-- include: validation/record_faults.sql
SELECT topic, partition_no, record_offset,
       if(count(rule) = 0, 'accepted', 'dead_letter') AS destination,
       count(rule)::INTEGER AS violations,
       coalesce(string_agg(DISTINCT rule, ',' ORDER BY rule), '') AS broken_rules
FROM records LEFT JOIN faults USING (record_id)
GROUP BY topic, partition_no, record_offset
