WITH
-- include: operators/distinct_events.sql
, marked AS (
    SELECT *, metric_value >= warning_at AS breaches,
           (lag(metric_value) OVER series >= warning_at
            AND event_time - lag(event_time) OVER series <= INTERVAL 300 SECOND) IS NOT TRUE AS starts
    FROM telemetry JOIN metric_catalog USING (metric_name)
    WINDOW series AS (PARTITION BY device_id, metric_name ORDER BY event_time, ingestion_time, event_id)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (
        PARTITION BY device_id, metric_name ORDER BY event_time, ingestion_time, event_id) AS episode_no
    FROM marked WHERE breaches
)
SELECT device_id, metric_name, episode_no, min(event_time) AS start_time, max(event_time) AS end_time,
       count(*) AS readings, max(metric_value) AS peak_value,
       if(peak_value >= critical_at, 'critical', 'warning') AS severity
FROM numbered GROUP BY device_id, metric_name, episode_no, critical_at
