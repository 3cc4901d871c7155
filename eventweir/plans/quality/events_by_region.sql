WITH
-- include: operators/distinct_events.sql
SELECT country_code, region,
       count(*) FILTER (domain = 'activity') AS activity_count,
       count(*) FILTER (domain = 'order') AS order_count,
       count(*) FILTER (domain = 'payment') AS payment_count,
       count(*) FILTER (domain = 'telemetry') AS telemetry_count,
       count(*) / (SELECT count(*) FROM all_events) AS event_share,
       count(DISTINCT nullif(user_id, '')) AS users,
       country_code = 'BR' AND region IN ('north', 'northeast', 'midwest', 'southeast', 'south')
           AS is_known
FROM all_events GROUP BY country_code, region
