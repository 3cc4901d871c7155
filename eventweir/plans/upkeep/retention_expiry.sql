WITH
-- include: operators/distinct_events.sql
, aged AS (
    SELECT domain, event_time::DATE AS event_date,
           (max(ingestion_time) OVER ())::DATE - event_date AS age
    FROM all_deliveries
)
SELECT domain, event_date, age::INTEGER AS age_days, age >= 7 AS expired, count(*) AS rows_before,
       count(*) FILTER (age < 7) AS rows_after
FROM aged GROUP BY domain, event_date, age
