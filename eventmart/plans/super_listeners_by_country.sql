-- uses: silver_events, super_listener_days
-- Super listeners, listening users and their share per country.
SELECT
    l.country,
    CAST(count(s.user_id) AS BIGINT) AS super_users,
    CAST(count(*) AS BIGINT) AS listening_users,
    count(s.user_id) / count(*) AS share
FROM (SELECT DISTINCT user_id, country FROM silver_events WHERE event_type IN ('play', 'complete')) AS l
LEFT JOIN (SELECT DISTINCT user_id FROM super_listener_days) AS s ON l.user_id = s.user_id
GROUP BY l.country
HAVING count(s.user_id) > 0
