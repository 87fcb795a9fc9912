-- uses: super_listener_days
-- Distinct users with at least one super-listener day.
SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS super_users_count
FROM super_listener_days
