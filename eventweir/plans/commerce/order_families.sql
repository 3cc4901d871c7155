WITH RECURSIVE
-- include: operators/distinct_events.sql
, descent (ancestor, order_id, steps) AS (
    SELECT order_id, order_id, 0 FROM current_orders
    UNION ALL
    SELECT ancestor, child.order_id, steps + 1
    FROM descent JOIN current_orders AS child ON nullif(parent_order_id, '') = descent.order_id
    WHERE child.order_id <> ancestor
)
SELECT ancestor AS order_id, count(*) FILTER (steps = 1) AS children, count(*) AS descendants,
       max(steps) AS generations,
       count(*) FILTER (order_status NOT IN ('delivered', 'cancelled', 'returned', 'failed'))
           AS open_descendants,
       coalesce(sum(order_amount) FILTER (order_currency = 'BRL'), 0) AS descendant_gross_brl
FROM descent JOIN current_orders USING (order_id) WHERE steps > 0 GROUP BY ancestor
