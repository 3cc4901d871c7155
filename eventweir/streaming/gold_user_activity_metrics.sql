WITH
-- include: operators/distinct_events.sql
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end, region, count(*) AS event_count,
       count(DISTINCT user_id) AS active_users, count(DISTINCT (user_id, session_id)) AS sessions,
       count(*) FILTER (action_type = 'purchase_complete') AS purchases
FROM activity GROUP BY window_start, region
