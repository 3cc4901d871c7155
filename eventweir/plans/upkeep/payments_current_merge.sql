WITH
-- include: operators/distinct_events.sql
,
-- include: validation/first_sent_records.sql
, merged AS (
    FROM (SELECT payment_id, event_id, event_time, ingestion_time, order_id, payment_status, currency,
                 payment_amount
          FROM payment_log
          UNION ALL
          SELECT doc ->> 'payment_id', event_id, event_time, ingestion_time, doc ->> 'order_id',
                 doc ->> 'payment_status', doc ->> 'currency',
                 TRY_CAST(doc ->> 'payment_amount' AS DECIMAL(18, 2))
          FROM kept ANTI JOIN payment_log USING (event_id) WHERE topic = 'events.payments.v1')
    QUALIFY row_number() OVER (
        PARTITION BY payment_id ORDER BY event_time DESC, ingestion_time DESC, event_id DESC) = 1
)
SELECT merged.* EXCLUDE (ingestion_time), earlier.payment_status AS previous_status,
       CASE WHEN earlier.event_id IS NULL THEN 'inserted'
            WHEN earlier.event_id <> merged.event_id THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM merged LEFT JOIN current_payments AS earlier USING (payment_id)
