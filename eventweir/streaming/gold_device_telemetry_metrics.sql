WITH
-- include: operators/distinct_events.sql
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end, device_id, app_version, metric_name,
       count(*) AS readings, min(metric_value) AS min_value, max(metric_value) AS max_value,
       avg(metric_value) AS mean_value, count(*) FILTER (threshold_breached) AS breaches
FROM telemetry GROUP BY window_start, device_id, app_version, metric_name
