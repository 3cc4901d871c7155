WITH
-- include: validation/first_sent_records.sql
SELECT event_id, event_time, ingestion_time, trace_id, doc ->> 'device_id' AS device_id,
       doc ->> 'user_id' AS user_id, doc ->> 'session_id' AS session_id,
       doc ->> 'metric_name' AS metric_name, metric_type, metric_unit,
       (doc ->> 'metric_value')::DOUBLE AS metric_value,
       CASE WHEN metric_value >= critical_at THEN 'critical'
            WHEN metric_value >= warning_at THEN 'warning'
            WHEN coalesce(warning_at, critical_at) IS NOT NULL THEN 'info' END AS severity,
       coalesce(severity <> 'info', false) AS threshold_breached,
       doc ->> 'severity' AS stated_severity,
       coalesce((doc ->> 'threshold_breached')::BOOLEAN, false) AS stated_breached,
       doc ->> 'platform' AS platform, doc ->> 'device_type' AS device_type,
       doc ->> 'manufacturer' AS manufacturer, doc ->> 'model' AS model,
       doc ->> 'app_version' AS app_version, doc ->> 'os_name' AS os_name,
       doc ->> 'os_version' AS os_version, doc ->> 'network_type' AS network_type,
       doc ->> 'region' AS region, doc ->> 'country_code' AS country_code,
       event_time::DATE AS event_date
FROM kept LEFT JOIN metric_catalog AS c ON c.metric_name = (doc ->> 'metric_name')
WHERE topic = 'events.device_telemetry.v1'
