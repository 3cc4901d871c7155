WITH
-- include: operators/distinct_events.sql
SELECT event_id, order_id,
       list_sum([i.quantity * i.unit_price::DECIMAL(28, 2) FOR i IN items]) AS computed_gross,
       list_sum([coalesce(i.discount_amount, 0) FOR i IN items]) AS computed_discount,
       list_sum([i.quantity FOR i IN items])::BIGINT AS computed_units,
       greatest(order_amount::DECIMAL(28, 2) - coalesce(discount_amount, 0)
                + coalesce(shipping_amount, 0) + coalesce(tax_amount, 0), 0) AS computed_net,
       order_amount = computed_gross AS gross_ok,
       coalesce(discount_amount, 0) = computed_discount AS discount_ok,
       item_count = computed_units AS units_ok, net_amount = computed_net AS net_ok,
       (gross_ok AND discount_ok AND units_ok AND net_ok) IS NOT FALSE AS reconciled
FROM order_log
