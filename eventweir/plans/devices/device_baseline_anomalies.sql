WITH
-- include: operators/distinct_events.sql
, judged AS (
    SELECT *, list(metric_value) OVER (
        PARTITION BY device_id, metric_name ORDER BY event_time, ingestion_time, event_id
        ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS baseline
    FROM telemetry
)
SELECT event_id, device_id, metric_name, event_time, metric_value,
       len(baseline)::INTEGER AS baseline_size, list_avg(baseline) AS baseline_mean,
       list_stddev_samp(baseline) AS baseline_stddev,
       (metric_value - baseline_mean) / baseline_stddev AS z_score
FROM judged WHERE len(baseline) >= 10 AND list_unique(baseline) > 1 AND abs(z_score) > 3
