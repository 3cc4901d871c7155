WITH
-- include: operators/distinct_events.sql
SELECT o.event_id AS order_event_id, o.order_id, o.event_time AS created_time,
       count(p.event_id) AS captures,
       first(payment_id ORDER BY p.event_time, p.ingestion_time, p.event_id) AS payment_id,
       epoch(min(p.event_time) - o.event_time) AS seconds_to_capture,
       CASE WHEN captures > 0 THEN 'paid'
            WHEN o.event_time + INTERVAL 900 SECOND < (SELECT max(event_time) FROM payment_log)
            THEN 'timed_out' ELSE 'waiting' END AS outcome
FROM order_log AS o
LEFT JOIN payment_log AS p ON p.order_id = o.order_id AND p.payment_status = 'captured'
    AND p.event_time BETWEEN o.event_time AND o.event_time + INTERVAL 900 SECOND
WHERE order_status = 'created' AND payment_required
GROUP BY o.event_id, o.order_id, o.event_time
