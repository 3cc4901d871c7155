WITH
-- include: operators/distinct_events.sql
, judged AS (
    SELECT event_id, payment_id, {
        refund_status: is_refund AND payment_status NOT IN ('refunded', 'chargeback'),
        failure_reason: (failure_reason IS NULL) = (payment_status = 'failed'),
        installments: (installments IS NULL) = (payment_method = 'credit_card'),
        card_brand: (card_brand IS NULL) = (payment_method IN ('credit_card', 'debit_card')),
        payment_provider: (payment_provider IS NULL) <> (payment_method = 'cash'),
        gateway_transaction_id: (gateway_transaction_id IS NULL) <> (payment_method = 'cash'),
        settlement_date: (settlement_date IS NULL)
            = (payment_status IN ('settled', 'refunded', 'chargeback')),
        settlement_delay: settlement_date - event_time::DATE NOT IN (0, 1, 2),
        payment_attempt: NOT (coalesce(payment_attempt, 1) = 1
                              OR (payment_status = 'failed' AND payment_attempt IN (2, 3))),
        platform: channel || ' ' || platform NOT IN (
            'web web', 'mobile_app android', 'mobile_app ios', 'call_center backend_api',
            'partner_api backend_api', 'in_store pos'),
        store_method: channel = 'in_store'
            AND payment_method NOT IN ('cash', 'debit_card', 'credit_card', 'pix'),
        partition_key: partition_key <> order_id} AS broken
    FROM payment_log
)
SELECT event_id, payment_id, rule
FROM (UNPIVOT (SELECT event_id, payment_id, broken.* FROM judged)
      ON COLUMNS(* EXCLUDE (event_id, payment_id)) INTO NAME rule VALUE is_broken)
WHERE is_broken
