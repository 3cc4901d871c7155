WITH
-- include: operators/distinct_events.sql
SELECT experiment_id, variant, user_id, count(DISTINCT event_id) AS event_count,
       count(DISTINCT session_id) AS sessions,
       min(event_time) AS first_exposed, max(event_time) AS last_exposed,
       count(*) OVER (PARTITION BY experiment_id, user_id) > 1 AS conflicted
FROM (SELECT *, unnest(experiment_assignments, recursive := true) FROM activity)
GROUP BY experiment_id, variant, user_id
