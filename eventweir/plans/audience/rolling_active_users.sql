WITH
-- include: operators/distinct_events.sql
, calendar AS (
    SELECT region, unnest(generate_series((SELECT min(event_time)::DATE FROM activity),
                                          (SELECT max(event_time)::DATE FROM activity),
                                          INTERVAL 1 DAY))::DATE AS event_date
    FROM (SELECT DISTINCT region FROM activity)
)
SELECT event_date, region,
       count(DISTINCT user_id) FILTER (event_date = event_time::DATE) AS users_1d,
       count(DISTINCT user_id) FILTER (event_date - event_time::DATE BETWEEN 0 AND 6) AS users_7d,
       count(DISTINCT user_id) FILTER (event_date - event_time::DATE BETWEEN 0 AND 27) AS users_28d,
       users_1d / nullif(users_28d, 0) AS stickiness
FROM calendar JOIN activity USING (region) GROUP BY event_date, region
