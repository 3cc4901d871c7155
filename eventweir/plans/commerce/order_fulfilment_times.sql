WITH
-- include: operators/distinct_events.sql
, firsts AS (
    FROM order_log QUALIFY row_number() OVER (
        PARTITION BY order_id, order_status ORDER BY event_time, ingestion_time, event_id) = 1
), deliveries AS (
    SELECT coalesce(c.fulfilment_type, '(none)') AS fulfilment_type, c.region,
           epoch(d.event_time - c.event_time) / 3600 AS took,
           TRY_CAST((c.properties -> 'estimated_delivery_hours')::VARCHAR AS DOUBLE) AS promise
    FROM firsts AS c JOIN firsts AS d USING (order_id)
    WHERE c.order_status = 'created' AND d.order_status = 'delivered' AND d.event_time >= c.event_time
)
SELECT fulfilment_type, region, count(*) AS orders, avg(took) AS mean_hours,
       list(took ORDER BY took)[ceil(50 * count(*) / 100)::BIGINT] AS p50_hours,
       list(took ORDER BY took)[ceil(90 * count(*) / 100)::BIGINT] AS p90_hours,
       count(promise) AS promised_orders, avg((took <= promise)::INTEGER) AS on_time_share
FROM deliveries GROUP BY fulfilment_type, region
