WITH
-- include: operators/distinct_events.sql
, judged AS (
    SELECT event_id, device_id,
           CASE WHEN metric_value >= critical_at THEN 'critical'
                WHEN metric_value >= warning_at THEN 'warning'
                WHEN coalesce(warning_at, critical_at) IS NOT NULL THEN 'info' END AS derived, {
        metric_type: t.metric_type <> m.metric_type,
        metric_unit: t.metric_unit <> m.metric_unit,
        value_range: metric_value < usual_min OR metric_value > usual_max,
        severity: m.metric_type IS NOT NULL AND severity IS DISTINCT FROM derived,
        threshold_breached: m.metric_type IS NOT NULL
            AND coalesce(threshold_breached, false) <> coalesce(derived <> 'info', false),
        device_type: NOT list_contains(device_types, device_type),
        os_release: NOT list_contains(os_releases, {os_name: os_name, os_version: os_version}),
        model: manufacturer IS NOT NULL AND model IS NOT NULL
            AND NOT list_contains(models, {manufacturer: manufacturer, model: model}),
        network_type: NOT if(network_type IS NULL, network_optional,
                             list_contains(network_types, network_type)),
        partition_key: partition_key <> device_id} AS broken
    FROM telemetry AS t
    LEFT JOIN metric_catalog AS m USING (metric_name) LEFT JOIN platform_catalog USING (platform)
)
SELECT event_id, device_id, rule
FROM (UNPIVOT (SELECT event_id, device_id, broken.* FROM judged)
      ON COLUMNS(* EXCLUDE (event_id, device_id)) INTO NAME rule VALUE is_broken)
WHERE is_broken
