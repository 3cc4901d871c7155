WITH
-- include: operators/distinct_events.sql
, placed AS (
    SELECT *, count(*) FILTER (order_status = 'created')
                  OVER (PARTITION BY time_bucket(INTERVAL 5 MINUTE, event_time)) AS window_orders
    FROM order_log
)
SELECT event_time::DATE AS event_date, count(*) AS deliveries, count(DISTINCT event_id) AS events,
       count(DISTINCT merchant_id) AS merchants,
       count(DISTINCT event_id) FILTER (order_status = 'created') AS orders,
       max(window_orders) AS peak_orders_5m
FROM placed JOIN (SELECT event_id FROM order_events) USING (event_id) GROUP BY event_date
