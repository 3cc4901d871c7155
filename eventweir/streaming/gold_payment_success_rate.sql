WITH
-- include: operators/distinct_events.sql
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end, payment_method, count(*) AS event_count,
       count(*) FILTER (payment_status IN ('authorised', 'captured', 'settled')) AS successes,
       count(*) FILTER (payment_status = 'failed') AS failures,
       successes / nullif(successes + failures, 0) AS success_rate
FROM payment_log GROUP BY window_start, payment_method
