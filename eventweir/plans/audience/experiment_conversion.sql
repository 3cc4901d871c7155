WITH
-- include: operators/distinct_events.sql
, exposed AS (
    SELECT experiment_id, user_id, min(variant) AS variant, min(event_time) AS since
    FROM (SELECT *, unnest(experiment_assignments, recursive := true) FROM activity) AS a
    GROUP BY experiment_id, user_id HAVING count(DISTINCT a.variant) = 1
), variants AS (
    SELECT experiment_id, variant, count(*) AS users,
           count(*) FILTER (EXISTS (
               FROM activity AS p WHERE p.user_id = e.user_id AND action_type = 'purchase_complete'
                                    AND event_time >= since)) AS converted
    FROM exposed AS e GROUP BY experiment_id, variant
), compared AS (
    SELECT v.*, v.converted / v.users AS conversion_rate,
           conversion_rate - c.converted / c.users AS rate_difference,
           (v.converted + c.converted) / (v.users + c.users) AS p,
           rate_difference / nullif(sqrt(p * (1 - p) * (1 / v.users + 1 / c.users)), 0) AS z_score
    FROM variants AS v
    LEFT JOIN variants AS c ON c.experiment_id = v.experiment_id AND c.variant = 'A' AND v.variant <> 'A'
)
SELECT * EXCLUDE (p) FROM compared
