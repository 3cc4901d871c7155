WITH
-- include: operators/distinct_events.sql
, carts AS (
    SELECT user_id, session_id, properties ->> 'sku' AS sku, event_time AS added_time, action_type
    FROM activity
    WHERE action_type IN ('add_to_cart', 'remove_from_cart')
      AND json_type(properties -> 'sku') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY user_id, session_id, sku
                               ORDER BY event_time DESC, ingestion_time DESC, event_id DESC) = 1
), ordered AS (
    SELECT user_id, event_time, unnest(items).sku AS sku FROM order_log WHERE order_status = 'created'
)
SELECT user_id, session_id, sku, added_time,
       (SELECT min(event_time) FROM ordered AS o
        WHERE o.user_id = c.user_id AND o.sku = c.sku
          AND event_time BETWEEN added_time AND added_time + INTERVAL 72 HOUR) AS recovered_time
FROM carts AS c
WHERE action_type = 'add_to_cart' AND NOT EXISTS (
    FROM activity AS p
    WHERE p.action_type = 'purchase_complete' AND p.user_id = c.user_id
      AND p.session_id = c.session_id AND p.event_time >= added_time)
