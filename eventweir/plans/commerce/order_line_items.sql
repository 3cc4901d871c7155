WITH
-- include: operators/distinct_events.sql
, lines AS (
    SELECT order_id, generate_subscripts(items, 1) AS n, unnest(items) AS item FROM current_orders
)
SELECT order_id, coalesce(n, 0)::INTEGER AS line_no, merchant_id, order_status, order_currency,
       item.item_id, item.sku, item.product_name, item.category, item.quantity, item.unit_price,
       item.quantity * item.unit_price::DECIMAL(28, 2) AS line_gross,
       if(n IS NULL, NULL, coalesce(item.discount_amount, 0)) AS line_discount,
       line_gross - line_discount AS line_net
FROM current_orders LEFT JOIN lines USING (order_id)
