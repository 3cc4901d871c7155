WITH
-- include: operators/distinct_events.sql
SELECT event_id, device_id, event_time, metric_name, metric_value,
       avg(metric_value) OVER fleet AS metric_mean, stddev_samp(metric_value) OVER fleet AS metric_stddev,
       (metric_value - metric_mean) / nullif(metric_stddev, 0) AS z_score
FROM telemetry WINDOW fleet AS (PARTITION BY metric_name)
QUALIFY abs(z_score) > 3
