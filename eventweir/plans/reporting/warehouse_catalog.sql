WITH
-- include: validation/first_sent_records.sql
, domains (subject, silver, gold, gold_keys) AS (VALUES
    ('user_activity', 'silver_user_activity', 'gold_user_activity_metrics', ['region']),
    ('orders', 'silver_orders', 'gold_order_metrics_5m', ['region', 'order_currency']),
    ('payments', 'silver_payments', 'gold_payment_success_rate', ['payment_method']),
    ('device_telemetry', 'silver_device_metrics', 'gold_device_telemetry_metrics',
     ['device_id', 'app_version', 'metric_name'])
), events AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start
    FROM domains LEFT JOIN kept ON topic = 'events.' || subject || '.v1'
)
SELECT 'bronze' AS namespace, 'bronze_' || subject || '_events' AS table_name, count(topic) AS row_count,
       max(record_time) AS newest_time
FROM domains LEFT JOIN records ON topic = 'events.' || subject || '.v1' GROUP BY subject
UNION ALL
SELECT 'silver', silver, count(topic), max(event_time) FROM events GROUP BY silver
UNION ALL
SELECT 'silver', 'silver_user_sessions', count(DISTINCT [doc ->> 'user_id', doc ->> 'session_id']), max(event_time)
FROM kept WHERE topic = 'events.user_activity.v1'
UNION ALL
SELECT 'gold', gold,
       count(DISTINCT (window_start, [json_extract_string(doc, name) FOR name IN gold_keys])) FILTER (topic IS NOT NULL),
       max(window_start)
FROM events GROUP BY gold
