WITH RECURSIVE
-- include: operators/distinct_events.sql
, steps (step_no, action_type) AS (
    VALUES (1, 'page_view'), (2, 'add_to_cart'), (3, 'checkout_start'), (4, 'purchase_complete')
), reached (user_id, session_id, platform, step_no, reached_at, seconds) AS (
    SELECT user_id, session_id, first(platform ORDER BY event_time, ingestion_time, event_id), 0,
           min(event_time), NULL::DOUBLE
    FROM activity GROUP BY user_id, session_id
    UNION ALL
    SELECT user_id, session_id, r.platform, s.step_no, min(event_time),
           if(s.step_no > 1, epoch(min(event_time) - reached_at), NULL)
    FROM reached AS r JOIN steps AS s ON s.step_no = r.step_no + 1
    JOIN activity USING (user_id, session_id, action_type)
    WHERE event_time >= reached_at GROUP BY user_id, session_id, r.platform, s.step_no, reached_at
), funnels AS (
    SELECT DISTINCT platform, unnest([1, 2, 3, 4]) AS step_no FROM reached
)
SELECT platform, step_no, action_type, count(user_id) AS sessions,
       sessions / nullif(lag(sessions) OVER (PARTITION BY platform ORDER BY step_no), 0) AS step_rate,
       avg(seconds) AS mean_seconds
FROM funnels JOIN steps USING (step_no) LEFT JOIN reached USING (platform, step_no)
GROUP BY platform, step_no, action_type
