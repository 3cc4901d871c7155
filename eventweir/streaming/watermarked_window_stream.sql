WITH
-- include: operators/distinct_events.sql
, judged AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
           coalesce(window_start + INTERVAL 305 SECOND <= max(event_time) OVER (
               ORDER BY ingestion_time RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), false) AS dropped
    FROM activity
)
SELECT window_start, region, count(*) FILTER (NOT dropped) AS accepted_events,
       count(*) FILTER (dropped) AS dropped_events,
       count(DISTINCT user_id) FILTER (NOT dropped) AS accepted_users,
       window_start + INTERVAL 305 SECOND <= (SELECT max(event_time) FROM activity) AS closed
FROM judged GROUP BY window_start, region
