WITH
-- include: operators/distinct_events.sql
, searched AS (
    SELECT user_id,
           trim(regexp_replace(lower(properties ->> 'search_term'), ' +', ' ', 'g'), ' ') AS search_term,
           TRY_CAST((properties -> 'results_count')::VARCHAR AS DOUBLE) = 0 AS found_nothing,
           EXISTS (FROM activity AS c
                   WHERE c.action_type = 'add_to_cart'
                     AND c.user_id = s.user_id AND c.session_id = s.session_id
                     AND c.event_time BETWEEN s.event_time AND s.event_time + INTERVAL 600 SECOND
           ) AS led_to_cart
    FROM activity AS s
    WHERE action_type = 'search' AND json_type(properties -> 'search_term') = 'VARCHAR'
)
SELECT search_term, count(*) AS searches, count(DISTINCT user_id) AS users,
       count(*) FILTER (found_nothing) AS zero_result_searches,
       count(*) FILTER (led_to_cart) AS cart_searches
FROM searched WHERE search_term <> '' GROUP BY search_term
