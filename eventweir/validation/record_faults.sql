-- include: validation/parsed_records.sql
, top_places AS (
    SELECT record_id, topic, m.key AS path, m.key AS generic_path, m.key AS field_path, m.value
    FROM records, json_each(doc) AS m WHERE topic IN (SELECT topic FROM contract_fields)
), inner_places AS (
    SELECT record_id, topic,
           p.path || if(is_list, '[' || m.key || ']', '.' || m.key) AS path,
           p.path || if(is_list, '[]', '.' || m.key) AS generic_path,
           p.path || if(is_list, '[]', '.*') AS field_path, m.value
    FROM (SELECT *, json_type(value) = 'ARRAY' AS is_list
          FROM top_places JOIN contract_fields USING (topic, field_path)
          WHERE json_type(value) IN ('ARRAY', 'OBJECT')
            AND list_contains(json_types, lower(json_type(value)))) AS p, json_each(p.value) AS m
), closed_objects AS (
    SELECT record_id, topic, '' AS prefix, '' AS generic_prefix, doc AS value
    FROM records WHERE doc IS NOT NULL
    UNION ALL
    SELECT record_id, topic, path || '.', generic_path || '.', value
    FROM inner_places WHERE field_path LIKE '%[]' AND json_type(value) = 'OBJECT'
), places AS (
    SELECT *, CASE WHEN json_type(value) = 'VARCHAR' THEN value ->> '$' END AS text,
           CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(value ->> '$' AS DOUBLE) END AS number,
           CASE WHEN text IS NOT NULL THEN 'string' WHEN number = floor(number) THEN 'integer'
                WHEN number IS NOT NULL THEN 'number'
                ELSE coalesce(lower(json_type(value)), 'null') END AS kind
    FROM (FROM top_places UNION ALL FROM inner_places UNION ALL
          SELECT record_id, topic, prefix || m.key, generic_prefix || m.key, generic_prefix || m.key,
                 m.value
          FROM closed_objects AS o, json_each(o.value) AS m WHERE prefix <> '')
), verdicts AS (
    SELECT record_id, path, generic_path, unnest(if(json_types IS NULL, ['unknown_field'], [
        if(list_has_any(json_types, [kind, replace(kind, 'integer', 'number')]), NULL, 'type'),
        if(const_value IS NOT NULL AND text IS DISTINCT FROM const_value, 'const', NULL),
        if(enum_values IS NULL OR list_contains(enum_values, text)
           OR (kind = 'null' AND list_contains(json_types, 'null')), NULL, 'enum'),
        if(NOT regexp_full_match(text, regex_pattern), 'pattern', NULL),
        if(length(text) < min_length OR length(text) > max_length, 'length', NULL),
        if(number < min_value OR number > max_value, 'range', NULL),
        if(text IS NOT NULL AND NOT CASE text_format
            WHEN 'date' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d')
                AND TRY_CAST(text AS DATE) IS NOT NULL
            WHEN 'date-time' THEN regexp_full_match(text, (SELECT min(instant_format) FROM parsed))
                AND TRY_CAST(text AS TIMESTAMPTZ) IS NOT NULL END, 'format', NULL)])) AS rule
    FROM places LEFT JOIN contract_fields USING (topic, field_path)
), faults AS (
    FROM verdicts WHERE rule IS NOT NULL
    UNION ALL
    SELECT record_id, prefix || name, field_path, 'required'
    FROM closed_objects
    JOIN (SELECT *, regexp_extract(field_path, '[^.]*$') AS name FROM contract_fields) USING (topic)
    WHERE is_required AND field_path = generic_prefix || name
      AND NOT list_contains(json_keys(value), name)
    UNION ALL
    SELECT record_id, '$', '$', if(is_known, 'malformed', 'unknown_topic')
    FROM (SELECT *, topic IN (SELECT topic FROM contract_fields) AS is_known FROM records)
    WHERE doc IS NULL OR NOT is_known
)
