WITH
-- include: operators/distinct_events.sql
, expected AS (
    SELECT domain, event_id, properties, payment_status, unnest(CASE domain
        WHEN 'activity' THEN ['foreground', 'scroll_depth_pct'] || CASE
            WHEN action_type = 'search' THEN ['search_term', 'results_count']
            WHEN action_type IN ('click', 'form_submit') THEN ['button_name']
            WHEN action_type IN ('video_play', 'video_pause') THEN ['video_id', 'playback_position_sec']
            WHEN action_type IN ('add_to_cart', 'remove_from_cart', 'purchase_complete')
                THEN ['sku', 'quantity'] ELSE [] END
        WHEN 'order' THEN ['estimated_delivery_hours', 'is_expedited']
            || if(channel IN ('web', 'mobile_app'), ['coupon_code'], [])
            || CASE fulfilment_type WHEN 'digital' THEN ['delivery_mode']
                                    WHEN 'pickup' THEN ['pickup_store_id'] ELSE [] END
        WHEN 'payment' THEN ['latency_ms', 'risk_score', 'anti_fraud_passed'] || CASE
            WHEN payment_method = 'pix' THEN ['pix_qr_dynamic']
            WHEN payment_method IN ('credit_card', 'debit_card') THEN ['tokenized_card'] ELSE [] END
        ELSE ['foreground', 'sdk_version', 'sample_rate_pct'] || CASE
            WHEN metric_name = 'network_latency_ms' THEN ['carrier', 'request_path']
            WHEN metric_name = 'app_launch_time_ms' THEN ['cold_start']
            WHEN metric_name IN ('crash_count', 'api_error_count') THEN ['error_domain'] ELSE [] END
        END) AS property_key
    FROM all_events
), judged AS (
    SELECT domain, event_id, property_key, CASE
        WHEN list_contains(json_keys(properties), property_key) IS NOT TRUE THEN 'missing'
        WHEN coalesce((properties -> property_key)::VARCHAR, 'null') <> CASE property_key
            WHEN 'delivery_mode' THEN '"instant"'
            WHEN 'anti_fraud_passed' THEN (payment_status NOT IN ('failed', 'chargeback'))::VARCHAR
            END THEN 'wrong_value' END AS problem
    FROM expected
)
FROM judged WHERE problem IS NOT NULL
