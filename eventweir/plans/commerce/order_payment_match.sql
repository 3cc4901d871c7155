WITH
-- include: operators/distinct_events.sql
SELECT order_id, order_status,
       if(NOT payment_required, 0, coalesce(net_amount, order_amount)) AS due,
       count(payment_id) AS payments,
       coalesce(sum(payment_amount) FILTER (p.payment_status IN ('captured', 'settled')), 0) AS paid,
       coalesce(sum(payment_amount) FILTER (p.payment_status IN ('refunded', 'chargeback')), 0)
           AS refunded,
       paid - due AS difference,
       CASE WHEN order_status IS NULL THEN 'no_order'
            WHEN bool_or(currency <> order_currency) THEN 'currency_mismatch'
            WHEN difference = 0 THEN 'matched' WHEN paid = 0 THEN 'unpaid'
            WHEN difference < 0 THEN 'underpaid' ELSE 'overpaid' END AS match_status
FROM current_orders FULL JOIN current_payments AS p USING (order_id)
GROUP BY order_id, order_status, payment_required, net_amount, order_amount
