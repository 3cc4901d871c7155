WITH
-- include: operators/distinct_events.sql
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end, region, order_currency,
       count(*) AS event_count, count(*) FILTER (order_status = 'created') AS orders,
       coalesce(sum(order_amount) FILTER (order_status = 'created'), 0) AS gross_amount,
       coalesce(sum(net_amount) FILTER (order_status = 'created'), 0) AS net_amount,
       coalesce(sum(item_count) FILTER (order_status = 'created'), 0)::BIGINT AS units,
       count(*) FILTER (order_status = 'cancelled') AS cancelled
FROM order_log GROUP BY window_start, region, order_currency
