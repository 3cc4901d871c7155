WITH
-- include: operators/distinct_events.sql
, starts AS (
    SELECT payment_id, user_id, merchant_id, event_time AS start_time FROM payment_log
    QUALIFY row_number() OVER (
        PARTITION BY payment_id ORDER BY event_time, ingestion_time, event_id) = 1
), known AS (
    SELECT *, greatest(event_time, ingestion_time) AS known_time FROM payment_log
), by_user AS (
    SELECT s.*,
           count(*) FILTER (payment_status = 'initiated' AND known_time >= start_time - INTERVAL 1 HOUR)
               AS user_starts_1h,
           count(*) FILTER (payment_status = 'failed' AND known_time >= start_time - INTERVAL 168 HOUR)
               AS user_failures_7d,
           coalesce(sum(payment_amount) FILTER (payment_status = 'captured' AND currency = 'BRL'), 0)
               AS user_captured_brl,
           min(epoch(start_time - known_time)) FILTER (payment_status = 'failed')
               AS seconds_since_failure
    FROM starts AS s LEFT JOIN known AS k ON k.user_id = s.user_id AND known_time < start_time
    GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM known AS k
           WHERE k.merchant_id = s.merchant_id AND payment_status = 'failed'
             AND known_time < start_time AND known_time >= start_time - INTERVAL 24 HOUR)
              AS merchant_failures_24h
FROM by_user AS s
