WITH
-- include: operators/distinct_events.sql
,
-- include: validation/first_sent_records.sql
, offered AS (
    SELECT *, CASE event_type WHEN 'user_activity' THEN 'activity' WHEN 'order_event' THEN 'order'
                              WHEN 'payment_event' THEN 'payment' ELSE 'telemetry' END AS domain
    FROM kept
), fates AS (
    SELECT domain, event_time, 'stored' AS fate FROM all_events
    UNION ALL
    SELECT domain, offered.event_time, if(all_events.event_time IS NULL, 'inserted', 'skipped')
    FROM offered LEFT JOIN all_events USING (domain, event_id)
)
SELECT domain, event_time::DATE AS event_date, count(*) FILTER (fate = 'stored') AS rows_before,
       count(*) FILTER (fate = 'inserted') AS inserted, count(*) FILTER (fate = 'skipped') AS skipped,
       rows_before + inserted AS rows_after
FROM fates GROUP BY domain, event_date
