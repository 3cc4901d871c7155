WITH
-- include: operators/distinct_events.sql
, facts AS (
    SELECT *, event_id IN (SELECT event_id FROM current_orders) AS is_order,
           event_id IN (SELECT event_id FROM current_payments) AS is_payment
    FROM all_events
)
SELECT user_id, count(*) FILTER (is_order) AS orders,
       coalesce(sum(net_amount) FILTER (
           is_order AND order_currency = 'BRL'
           AND order_status NOT IN ('cancelled', 'failed', 'returned')), 0) AS spend_brl,
       count(*) FILTER (is_payment) AS payments,
       count(*) FILTER (is_payment AND payment_status = 'failed') AS failed_payments,
       count(*) FILTER (domain = 'activity') AS actions,
       count(DISTINCT session_id) FILTER (domain = 'activity') AS sessions,
       count(DISTINCT event_time::DATE) FILTER (domain = 'activity') AS active_days,
       count(DISTINCT device_id) AS devices, max(event_time) AS last_seen,
       ((SELECT max(event_time) FROM all_events)::DATE - max(event_time)::DATE)::INTEGER
           AS recency_days
FROM facts WHERE user_id <> '' GROUP BY user_id
