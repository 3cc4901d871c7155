WITH
-- include: operators/distinct_events.sql
SELECT user_id, session_id, min(event_time) AS session_start, max(event_time) AS session_end,
       epoch(session_end - session_start) AS duration_seconds, count(*) AS event_count,
       count(DISTINCT page) AS distinct_pages,
       bool_or(action_type = 'purchase_complete') AS purchased,
       first(page ORDER BY event_time, ingestion_time, event_id) AS entry_page,
       last(page ORDER BY event_time, ingestion_time, event_id) AS exit_page,
       first(channel ORDER BY event_time, ingestion_time, event_id) AS channel,
       first(platform ORDER BY event_time, ingestion_time, event_id) AS platform,
       first(region ORDER BY event_time, ingestion_time, event_id) AS region
FROM activity GROUP BY user_id, session_id
