WITH
-- include: operators/distinct_events.sql
, rated AS (
    SELECT *, first_event_time::DATE AS start_date, coalesce(payment_provider, '(none)') AS provider,
           if(payment_status = 'failed', nullif(failure_reason, ''), NULL) AS reason,
           count(reason) OVER (PARTITION BY start_date, provider, reason) AS reason_count
    FROM current_payments WHERE NOT is_refund
)
SELECT start_date, provider AS payment_provider, count(*) AS payments,
       count(*) FILTER (payment_status IN (
           'authorised', 'captured', 'settled', 'refunded', 'chargeback')) AS approved,
       count(*) FILTER (payment_status = 'failed') AS failed,
       count(*) FILTER (payment_status = 'chargeback') AS chargebacks,
       approved / nullif(approved + failed, 0) AS approval_rate,
       first(reason ORDER BY reason_count DESC, reason) AS top_failure_reason,
       avg(TRY_CAST((properties -> 'latency_ms')::VARCHAR AS DOUBLE)) AS mean_latency_ms
FROM rated GROUP BY start_date, provider
