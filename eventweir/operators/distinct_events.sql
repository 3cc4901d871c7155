activity AS (
    SELECT DISTINCT * REPLACE (timezone('UTC', event_time) AS event_time,
                               timezone('UTC', ingestion_time) AS ingestion_time),
           TRY_CAST(event_properties AS JSON) AS properties
    FROM activity_events
), order_log AS (
    SELECT DISTINCT * REPLACE (timezone('UTC', event_time) AS event_time,
                               timezone('UTC', ingestion_time) AS ingestion_time),
           TRY_CAST(event_properties AS JSON) AS properties
    FROM order_events
), payment_log AS (
    SELECT DISTINCT * REPLACE (timezone('UTC', event_time) AS event_time,
                               timezone('UTC', ingestion_time) AS ingestion_time),
           TRY_CAST(event_properties AS JSON) AS properties
    FROM payment_events
), telemetry AS (
    SELECT DISTINCT * REPLACE (timezone('UTC', event_time) AS event_time,
                               timezone('UTC', ingestion_time) AS ingestion_time),
           TRY_CAST(event_properties AS JSON) AS properties
    FROM telemetry_events
), all_events AS (
    SELECT 'activity' AS domain, * FROM activity
    UNION ALL BY NAME SELECT 'order' AS domain, * FROM order_log
    UNION ALL BY NAME SELECT 'payment' AS domain, * FROM payment_log
    UNION ALL BY NAME SELECT 'telemetry' AS domain, * FROM telemetry
), all_deliveries AS (
    SELECT * FROM all_events JOIN (
        SELECT event_id FROM activity_events UNION ALL SELECT event_id FROM order_events
        UNION ALL SELECT event_id FROM payment_events UNION ALL SELECT event_id FROM telemetry_events
    ) USING (event_id)
), current_orders AS (
    SELECT *, min(event_time) OVER (PARTITION BY order_id) AS first_event_time
    FROM order_log
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY event_time DESC, ingestion_time DESC, event_id DESC) = 1
), current_payments AS (
    SELECT *, min(event_time) OVER (PARTITION BY payment_id) AS first_event_time
    FROM payment_log
    QUALIFY row_number() OVER (
        PARTITION BY payment_id ORDER BY event_time DESC, ingestion_time DESC, event_id DESC) = 1
)
