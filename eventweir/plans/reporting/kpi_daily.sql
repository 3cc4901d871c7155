WITH
-- include: operators/distinct_events.sql
, dates AS (
    SELECT DISTINCT event_time::DATE AS event_date FROM all_events WHERE domain <> 'telemetry'
), days AS (
    SELECT event_date,
           (SELECT count(*) FROM current_orders WHERE first_event_time::DATE = event_date) AS orders,
           (SELECT coalesce(sum(net_amount), 0) FROM current_orders
            WHERE first_event_time::DATE = event_date AND order_currency = 'BRL'
              AND order_status NOT IN ('cancelled', 'failed', 'returned')) AS revenue_brl,
           (SELECT avg((payment_status <> 'failed')::INTEGER) FROM payment_log
            WHERE event_time::DATE = event_date
              AND payment_status IN ('authorised', 'captured', 'settled', 'failed')) AS success_rate,
           (SELECT count(DISTINCT user_id) FROM activity WHERE event_time::DATE = event_date)
               AS active_users,
           (SELECT count(*) FROM (SELECT min(event_time) AS since FROM activity GROUP BY user_id)
            WHERE since::DATE = event_date) AS new_users
    FROM dates
)
SELECT days.*, days.revenue_brl - earlier.revenue_brl AS revenue_change_7d
FROM days LEFT JOIN days AS earlier ON earlier.event_date = days.event_date - 7
