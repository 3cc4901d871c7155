WITH
-- include: operators/distinct_events.sql
, members AS (
    SELECT user_id, date_trunc('week', min(event_time))::DATE AS cohort_week,
           first(channel ORDER BY event_time, ingestion_time, event_id) AS first_channel,
           list(DISTINCT date_trunc('week', event_time)::DATE) AS active_weeks,
           (max(max(event_time)) OVER ())::DATE AS last_date
    FROM activity GROUP BY user_id
)
SELECT cohort_week, first_channel, week_no, count(*) AS cohort_users,
       count(*) FILTER (list_contains(active_weeks, cohort_week + 7 * week_no)) AS active_users,
       active_users / cohort_users AS retention
FROM (SELECT *, unnest(generate_series(0, (last_date - cohort_week) // 7))::INTEGER AS week_no
      FROM members)
GROUP BY cohort_week, first_channel, week_no
