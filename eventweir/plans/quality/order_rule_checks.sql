WITH
-- include: operators/distinct_events.sql
, judged AS (
    SELECT event_id, order_id, {
        shipping: fulfilment_type IN ('pickup', 'digital') AND shipping_amount <> 0,
        payment_status: CASE
            WHEN NOT payment_required THEN payment_status IS NULL
            WHEN order_status IN ('created', 'submitted') THEN payment_status = 'pending'
            WHEN order_status = 'confirmed' THEN payment_status = 'authorised'
            WHEN order_status IN ('packed', 'shipped', 'delivered') THEN payment_status = 'captured'
            WHEN order_status = 'cancelled' THEN payment_status IN ('failed', 'refunded')
            WHEN order_status = 'returned' THEN payment_status = 'refunded'
            WHEN order_status = 'failed' THEN payment_status = 'failed' END IS NOT TRUE,
        payment_method: (payment_method IS NULL) = payment_required,
        platform: channel || ' ' || platform NOT IN (
            'web web', 'mobile_app android', 'mobile_app ios', 'call_center backend_api',
            'partner_api backend_api', 'in_store pos'),
        store_method: channel = 'in_store'
            AND payment_method NOT IN ('cash', 'debit_card', 'credit_card', 'pix'),
        partition_key: partition_key <> order_id} AS broken
    FROM order_log
)
SELECT event_id, order_id, rule
FROM (UNPIVOT (SELECT event_id, order_id, broken.* FROM judged)
      ON COLUMNS(* EXCLUDE (event_id, order_id)) INTO NAME rule VALUE is_broken)
WHERE is_broken
