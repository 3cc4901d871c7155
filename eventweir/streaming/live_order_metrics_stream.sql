WITH
-- include: operators/distinct_events.sql
, judged AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
           max(event_time) OVER (ORDER BY ingestion_time RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS newest_before
    FROM order_log
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, region, order_currency,
       count(*) AS event_count, count(*) FILTER (order_status = 'created') AS orders,
       coalesce(sum(order_amount) FILTER (order_status = 'created'), 0) AS gross_amount,
       coalesce(sum(net_amount) FILTER (order_status = 'created'), 0) AS net_amount,
       coalesce(sum(item_count) FILTER (order_status = 'created'), 0)::BIGINT AS units,
       count(*) FILTER (order_status = 'cancelled') AS cancelled
FROM judged
WHERE coalesce(window_start + INTERVAL 305 SECOND > newest_before, true)
  AND window_start + INTERVAL 305 SECOND <= (SELECT max(newest_before) FROM judged)
GROUP BY window_start, region, order_currency
