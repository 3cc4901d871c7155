WITH
-- include: operators/distinct_events.sql
, judged AS (
    SELECT event_id, user_id, {
        device_type: NOT (device_type IN ('mobile', 'tablet')
                          OR (device_type = 'desktop' AND platform = 'web')),
        channel: NOT if(platform = 'web', channel IN ('web', 'email', 'paid_media', 'organic'),
                        channel IN ('mobile_app', 'push_notification', 'paid_media', 'organic')),
        referrer: (referrer IS NULL) <> (page IN ('/', '/home')),
        campaign_id: (campaign_id IS NULL) = (channel IN ('paid_media', 'email', 'push_notification')),
        experiments: len(experiment_assignments) > 2
            OR experiment_assignments[1].experiment_id = experiment_assignments[2].experiment_id
            OR list_bool_or([a.variant NOT IN ('A', 'B', 'C') FOR a IN experiment_assignments]),
        partition_key: partition_key <> user_id} AS broken
    FROM activity
)
SELECT event_id, user_id, rule
FROM (UNPIVOT (SELECT event_id, user_id, broken.* FROM judged)
      ON COLUMNS(* EXCLUDE (event_id, user_id)) INTO NAME rule VALUE is_broken)
WHERE is_broken
