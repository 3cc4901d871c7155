WITH
-- include: operators/distinct_events.sql
SELECT domain, source_system, ingestion_time::DATE AS ingestion_date, count(*) AS event_count,
       count(*) FILTER (seconds < 0) AS early_events, count(*) FILTER (seconds > 5) AS slow_events,
       min(seconds) AS min_lag, avg(seconds) AS mean_lag,
       list(seconds ORDER BY seconds)[ceil(50 * count(*) / 100)::BIGINT] AS p50_lag,
       list(seconds ORDER BY seconds)[ceil(95 * count(*) / 100)::BIGINT] AS p95_lag,
       list(seconds ORDER BY seconds)[ceil(99 * count(*) / 100)::BIGINT] AS p99_lag,
       max(seconds) AS max_lag
FROM (SELECT *, epoch(ingestion_time - event_time) AS seconds FROM all_events)
GROUP BY domain, source_system, ingestion_date
