WITH
-- include: operators/distinct_events.sql
, lines AS (
    SELECT order_id, order_currency, date_trunc('week', first_event_time)::DATE AS week_start,
           unnest(items) AS item
    FROM current_orders WHERE order_status NOT IN ('cancelled', 'failed', 'returned')
), products AS (
    SELECT week_start, coalesce(item.category, '(none)') AS category, item.sku,
           sum(item.quantity)::BIGINT AS units, count(DISTINCT order_id) AS orders,
           sum(if(order_currency = 'BRL', item.quantity * item.unit_price::DECIMAL(28, 2), 0))
               AS gross_brl
    FROM lines GROUP BY ALL
)
SELECT week_start, category,
       (row_number() OVER (PARTITION BY week_start, category ORDER BY units DESC, sku))::INTEGER
           AS product_rank,
       sku, units, orders, gross_brl
FROM products QUALIFY product_rank <= 5
