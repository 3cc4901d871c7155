WITH
-- include: operators/distinct_events.sql
, booked AS (
    FROM payment_log WHERE payment_status IN ('settled', 'refunded', 'chargeback')
    QUALIFY row_number() OVER (PARTITION BY payment_id, payment_status
                               ORDER BY event_time DESC, ingestion_time DESC, event_id DESC) = 1
), days AS (
    SELECT merchant_id, currency, coalesce(settlement_date, event_time::DATE) AS booking_date,
           count(*) AS bookings,
           sum(if(payment_status = 'settled', payment_amount, 0)) AS settled_amount,
           sum(if(payment_status = 'refunded', payment_amount, 0)) AS refunded_amount,
           sum(if(payment_status = 'chargeback', payment_amount, 0)) AS chargeback_amount,
           settled_amount - refunded_amount - chargeback_amount AS net_amount
    FROM (SELECT * EXCLUDE (refunded_amount) FROM booked)
    GROUP BY merchant_id, currency, booking_date
)
SELECT *, sum(net_amount) OVER (PARTITION BY merchant_id, currency ORDER BY booking_date)
              AS running_balance
FROM days
