WITH
-- include: operators/distinct_events.sql
SELECT event_time::DATE AS event_date,
       coalesce(translate(
           [piece FOR piece IN split(regexp_split_to_array(page, '[?#]')[1], '/') IF piece <> ''][1],
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'home') AS section,
       count(*) AS event_count, count(*) FILTER (action_type = 'page_view') AS page_views,
       count(DISTINCT user_id) AS users,
       count(*) FILTER (regexp_matches(referrer, '^https?://')) AS external_entries,
       avg(TRY_CAST((properties -> 'scroll_depth_pct')::VARCHAR AS DOUBLE)) AS mean_scroll_pct
FROM activity GROUP BY ALL
