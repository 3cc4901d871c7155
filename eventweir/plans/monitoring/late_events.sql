WITH
-- include: operators/distinct_events.sql
SELECT *, epoch(watermark_time - event_time) AS seconds_behind
FROM (SELECT domain, event_id, event_time, ingestion_time,
             max(event_time) OVER (ORDER BY ingestion_time RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
                 - INTERVAL 5 SECOND AS watermark_time
      FROM all_events)
WHERE event_time < watermark_time
