WITH
-- include: operators/distinct_events.sql
, lines AS (
    SELECT *, count(*) OVER (PARTITION BY sku) AS baskets
    FROM (SELECT DISTINCT order_id, unnest(items).sku AS sku FROM current_orders)
)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS pair_orders,
       a.baskets AS orders_a, b.baskets AS orders_b, count(*) / a.baskets AS confidence,
       count(*) * (SELECT count(DISTINCT order_id) FROM lines) / (a.baskets * b.baskets) AS lift
FROM lines AS a JOIN lines AS b ON a.order_id = b.order_id AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.baskets, b.baskets HAVING count(*) >= 3
