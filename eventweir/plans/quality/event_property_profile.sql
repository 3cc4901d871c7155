WITH
-- include: operators/distinct_events.sql
, found AS (
    SELECT domain, domain_events, m.key AS property_key, m.value ->> '$' AS text,
           CASE m.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                       WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
           if(kind = 'number', TRY_CAST(text AS DOUBLE), NULL) AS number
    FROM (SELECT *, count(*) OVER (PARTITION BY domain) AS domain_events FROM all_events),
         json_each(properties) AS m
)
SELECT domain, property_key, kind AS json_type, count(*) AS event_count,
       count(*) / min(domain_events) AS event_share,
       if(kind = 'number', count(DISTINCT number), count(DISTINCT text)) AS distinct_values,
       min(number) AS min_number, max(number) AS max_number, avg(number) AS mean_number,
       if(kind = 'boolean', count(*) FILTER (text = 'true'), NULL) AS true_count
FROM found GROUP BY domain, property_key, kind
