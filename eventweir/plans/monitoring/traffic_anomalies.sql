WITH
-- include: operators/distinct_events.sql
, busy AS (
    SELECT domain, date_trunc('hour', event_time) AS hour_start, count(*) AS n
    FROM all_events GROUP BY ALL
), calendar AS (
    SELECT domain, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
               AS hour_start
    FROM busy GROUP BY domain
), hours AS (
    SELECT domain, hour_start, coalesce(n, 0) AS event_count,
           median(event_count) OVER (PARTITION BY domain, hour(hour_start)) AS usual_count
    FROM calendar LEFT JOIN busy USING (domain, hour_start)
)
SELECT *, median(abs(event_count - usual_count)) OVER (PARTITION BY domain, hour(hour_start)) AS spread,
       (event_count - usual_count) / greatest(spread, 1) AS score,
       CASE WHEN score > 5 THEN 'spike' WHEN score < -5 THEN 'drop' ELSE 'normal' END AS verdict
FROM hours
