WITH
-- include: operators/distinct_events.sql
, merchants AS (
    SELECT region, merchant_id, count(*) AS orders, count(DISTINCT user_id) AS buyers,
           coalesce(sum(net_amount), 0) AS revenue
    FROM current_orders
    WHERE order_currency = 'BRL' AND order_status NOT IN ('cancelled', 'failed', 'returned')
    GROUP BY region, merchant_id
)
SELECT region,
       (row_number() OVER (PARTITION BY region ORDER BY revenue DESC, merchant_id))::INTEGER
           AS merchant_rank,
       merchant_id, orders, buyers, revenue,
       revenue / nullif(sum(revenue) OVER (PARTITION BY region), 0) AS revenue_share
FROM merchants QUALIFY merchant_rank <= 10
