WITH
-- include: validation/first_sent_records.sql
, facts AS (
    SELECT *, (doc ->> 'order_status') = 'created' AS is_order,
           if(topic = 'events.payments.v1', doc ->> 'payment_status', NULL) AS payment_status
    FROM kept
)
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, count(*) AS event_count,
       count(*) FILTER (is_order) AS orders,
       coalesce(sum(TRY_CAST(doc ->> 'order_amount' AS DECIMAL(18, 2)))
                FILTER (is_order AND (doc ->> 'order_currency') = 'BRL'), 0) AS gross_brl,
       count(*) FILTER (payment_status IN ('authorised', 'captured', 'settled')) AS payment_successes,
       count(*) FILTER (payment_status = 'failed') AS payment_failures,
       payment_successes / nullif(payment_successes + payment_failures, 0) AS success_rate,
       count(DISTINCT doc ->> 'user_id') FILTER (topic = 'events.user_activity.v1') AS active_users,
       count(DISTINCT doc ->> 'device_id') AS devices,
       count(*) FILTER ((doc ->> 'threshold_breached') = 'true') AS breaches
FROM facts GROUP BY window_start
