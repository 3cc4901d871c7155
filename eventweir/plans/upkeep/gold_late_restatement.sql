WITH
-- include: operators/distinct_events.sql
SELECT event_time::DATE AS event_date, region, count(*) FILTER (days_late <= 0) AS published_events,
       count(DISTINCT user_id) FILTER (days_late <= 0) AS published_users,
       count(*) AS restated_events, count(DISTINCT user_id) AS restated_users,
       max(days_late)::INTEGER AS max_days_late
FROM (SELECT *, ingestion_time::DATE - event_time::DATE AS days_late FROM activity)
GROUP BY event_date, region HAVING max(days_late) > 0
