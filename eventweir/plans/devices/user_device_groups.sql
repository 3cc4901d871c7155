WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, device_id FROM telemetry_events WHERE user_id <> ''
), reach (user_id, other) AS (
    SELECT user_id, user_id FROM uses
    UNION
    SELECT reach.user_id, b.user_id
    FROM reach JOIN uses AS a ON a.user_id = other JOIN uses AS b USING (device_id)
)
SELECT reach.user_id, min(other) AS group_id, count(DISTINCT other) AS group_users,
       count(DISTINCT device_id) AS group_devices
FROM reach JOIN uses ON uses.user_id = other GROUP BY reach.user_id
