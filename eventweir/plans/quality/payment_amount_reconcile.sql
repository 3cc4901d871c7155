WITH
-- include: operators/distinct_events.sql
SELECT event_id, payment_id, payment_status,
       CASE WHEN is_refund
              OR payment_status IN ('authorised', 'captured', 'settled', 'refunded', 'chargeback')
            THEN payment_amount END AS expected_authorised,
       CASE WHEN payment_status IN ('refunded', 'chargeback')
              OR (NOT is_refund AND payment_status IN ('captured', 'settled'))
            THEN payment_amount END AS expected_captured,
       CASE WHEN is_refund OR payment_status IN ('refunded', 'chargeback')
            THEN payment_amount END AS expected_refunded,
       authorised_amount IS NOT DISTINCT FROM expected_authorised AS authorised_ok,
       captured_amount IS NOT DISTINCT FROM expected_captured AS captured_ok,
       refunded_amount IS NOT DISTINCT FROM expected_refunded AS refunded_ok
FROM payment_log
