WITH
-- include: operators/distinct_events.sql
, placed AS (
    SELECT order_id, user_id, event_time AS order_time, order_currency, order_amount FROM order_log
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time, ingestion_time, event_id) = 1
)
SELECT placed.*, count(event_id) AS touches,
       last(campaign_id ORDER BY event_time, ingestion_time, event_id) AS campaign_id,
       last(channel ORDER BY event_time, ingestion_time, event_id) AS touch_channel,
       max(event_time) AS touch_time
FROM placed LEFT JOIN activity AS t ON t.user_id = placed.user_id AND t.campaign_id <> ''
    AND event_time BETWEEN order_time - INTERVAL 168 HOUR AND order_time
GROUP BY ALL
