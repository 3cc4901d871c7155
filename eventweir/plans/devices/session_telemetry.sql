WITH
-- include: operators/distinct_events.sql
FROM (SELECT session_id, count(*) AS actions, bool_or(action_type = 'purchase_complete') AS purchased
      FROM activity WHERE session_id <> '' GROUP BY session_id)
JOIN (SELECT session_id, count(*) AS readings, count(DISTINCT device_id) AS devices,
             count(*) FILTER (threshold_breached) AS breaches,
             avg(metric_value) FILTER (metric_name = 'network_latency_ms' AND metric_value >= 0)
                 AS mean_latency_ms,
             sum(if(metric_name = 'crash_count' AND metric_value >= 0, metric_value, 0)) AS crashes
      FROM telemetry GROUP BY session_id) USING (session_id)
