WITH
-- include: validation/record_faults.sql
, fates AS (
    SELECT *, row_number() OVER (PARTITION BY topic, is_valid, strings['event_id'] ORDER BY record_time) AS n
    FROM (SELECT *, record_id NOT IN (SELECT record_id FROM faults) AS is_valid FROM parsed)
)
SELECT topic, record_time::DATE AS record_date, count(*) AS records,
       count(*) FILTER (NOT is_valid) AS dead_letters, count(*) FILTER (is_valid AND n > 1) AS repeats,
       count(*) FILTER (is_valid AND n = 1) AS new_events, new_events / count(*) AS event_yield
FROM fates GROUP BY topic, record_date
