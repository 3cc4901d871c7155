WITH
-- include: operators/distinct_events.sql
SELECT ['day_region', 'day', NULL, 'total'][grouping(event_date, region) + 1] AS grain,
       event_date, region, count(order_status) AS orders,
       coalesce(sum(order_amount) FILTER (order_currency = 'BRL'), 0) AS gross_brl,
       count(DISTINCT user_id) FILTER (domain = 'order') AS buyers,
       count(DISTINCT user_id) FILTER (domain = 'activity') AS active_users
FROM (SELECT *, event_time::DATE AS event_date FROM all_events)
WHERE domain = 'activity' OR order_status = 'created'
GROUP BY ROLLUP (event_date, region)
