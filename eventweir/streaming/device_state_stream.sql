WITH
-- include: operators/distinct_events.sql
SELECT device_id, metric_name, count(*) AS readings, avg(metric_value) AS mean_value,
       max(metric_value) AS max_value, max(event_time) AS last_time,
       last(metric_value ORDER BY event_time, ingestion_time, event_id) AS "last_value",
       last(app_version ORDER BY event_time, ingestion_time, event_id) AS last_app_version,
       CASE WHEN "last_value" >= critical_at THEN 'critical'
            WHEN "last_value" >= warning_at THEN 'warning'
            WHEN coalesce(warning_at, critical_at) IS NOT NULL THEN 'info' END AS last_severity,
       max(event_time) FILTER (metric_value >= critical_at) AS last_critical_time
FROM telemetry LEFT JOIN metric_catalog USING (metric_name)
GROUP BY device_id, metric_name, warning_at, critical_at
