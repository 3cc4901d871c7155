WITH
-- include: operators/distinct_events.sql
, releases AS (
    SELECT platform, app_version, min(event_time) AS first_seen, count(DISTINCT device_id) AS devices,
           count(DISTINCT device_id) FILTER (metric_name = 'crash_count' AND metric_value > 0)
               AS crashed_devices,
           1 - crashed_devices / devices AS crash_free_share, avg(launch_ms) AS mean_launch_ms,
           avg(launch_ms) FILTER ((properties -> 'cold_start')::VARCHAR = 'true') AS mean_cold_launch_ms
    FROM (SELECT *, if(metric_name = 'app_launch_time_ms' AND metric_value >= 0, metric_value, NULL)
                        AS launch_ms
          FROM telemetry)
    GROUP BY platform, app_version
)
SELECT *, lag(app_version) OVER by_age AS previous_version,
       crash_free_share - lag(crash_free_share) OVER by_age AS crash_free_change
FROM releases WINDOW by_age AS (PARTITION BY platform ORDER BY first_seen, app_version)
