WITH
-- include: operators/distinct_events.sql
, numbered AS (
    SELECT *, row_number() OVER (
               PARTITION BY order_id ORDER BY event_time, ingestion_time, event_id) AS n,
           n - row_number() OVER (
               PARTITION BY order_id, order_status ORDER BY event_time, ingestion_time, event_id) AS run
    FROM order_log
)
SELECT order_id, (row_number() OVER periods)::INTEGER AS period_no, order_status,
       lag(order_status) OVER periods AS previous_status, min(event_time) AS valid_from,
       lead(min(event_time)) OVER periods AS valid_to, count(*) AS event_count,
       valid_to IS NULL AS is_current
FROM numbered GROUP BY order_id, order_status, run
WINDOW periods AS (PARTITION BY order_id ORDER BY min(n))
