WITH
-- include: validation/parsed_records.sql
, sent AS (
    SELECT topic, record_time, all_records, m.key AS member_name,
           CASE WHEN m.type = 'VARCHAR' THEN 'string'
                WHEN m.type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN lower(m.type)
                WHEN m.value::DOUBLE = floor(m.value::DOUBLE) THEN 'integer' ELSE 'number' END AS kind
    FROM (SELECT *, count(doc) OVER (PARTITION BY topic) AS all_records FROM records),
         json_each(doc) AS m
)
SELECT sent.topic, member_name, kind AS json_type, count(*) AS records,
       count(*) / min(all_records) AS record_share,
       min(record_time) AS first_seen, max(record_time) AS last_seen,
       CASE WHEN json_types IS NULL THEN 'new_member'
            WHEN list_has_any(json_types, [kind, replace(kind, 'integer', 'number')]) THEN 'none'
            ELSE 'new_type' END AS drift
FROM sent LEFT JOIN contract_fields AS c ON c.topic = sent.topic AND field_path = member_name
GROUP BY sent.topic, member_name, kind, json_types
