WITH
-- include: operators/distinct_events.sql
SELECT order_id, event_id, event_time, user_id, merchant_id, order_status, payment_status,
       order_currency, net_amount, first_event_time,
       (SELECT count(*) FROM order_log AS e WHERE e.order_id = o.order_id) AS event_count
FROM current_orders AS o
