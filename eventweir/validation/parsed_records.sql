lenient_records AS (
    SELECT * REPLACE (timezone('UTC', record_time) AS record_time),
           concat_ws('/', topic, partition_no, record_offset) AS record_id,
           TRY_CAST(record_value AS JSON) AS lenient
    FROM topic_records
), repeating_names AS (
    SELECT record_id FROM lenient_records, json_tree(lenient) AS node
    GROUP BY record_id, node.parent, node.key HAVING count(*) > 1
), records AS (
    -- DuckDB accepts trailing commas, NaN and Infinity, which strict JSON does not.
    SELECT * EXCLUDE (lenient),
           CASE WHEN json_type(lenient) = 'OBJECT'
                 AND record_id NOT IN (FROM repeating_names)
                 AND NOT regexp_matches(regexp_replace(record_value, '"([^"\\]|\\.)*"', '0', 'g'),
                                        '(?i),\s*[\]}]|nan|inf')
                THEN lenient END AS doc
    FROM lenient_records
), top_strings AS (
    SELECT record_id, map(list(m.key), list(m.value ->> '$')) AS strings
    FROM records, json_each(doc) AS m WHERE m.type = 'VARCHAR' GROUP BY record_id
), parsed AS (
    SELECT *, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)' AS instant_format
    FROM records LEFT JOIN top_strings USING (record_id)
)
