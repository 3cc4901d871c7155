WITH
-- include: operators/distinct_events.sql
, paths AS (
    SELECT trace_id, string_agg(domain, '>' ORDER BY entered, domain) AS domain_path
    FROM (SELECT trace_id, domain, min(event_time) AS entered FROM all_events GROUP BY ALL)
    GROUP BY trace_id
)
SELECT trace_id,
       count(*) FILTER (domain = 'activity') AS activity_count,
       count(*) FILTER (domain = 'order') AS order_count,
       count(*) FILTER (domain = 'payment') AS payment_count,
       count(*) FILTER (domain = 'telemetry') AS telemetry_count,
       count(DISTINCT source_system) AS source_systems,
       min(event_time) AS first_time, max(event_time) AS last_time,
       epoch(last_time - first_time) AS duration_seconds, domain_path
FROM all_events JOIN paths USING (trace_id) GROUP BY trace_id, domain_path
