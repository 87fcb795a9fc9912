-- uses: silver_events
-- First-time versus returning active users per day.
WITH ud AS (SELECT DISTINCT user_id, event_date FROM silver_events),
firsts AS (SELECT user_id, min(event_date) AS first_date FROM ud GROUP BY user_id)
SELECT ud.event_date,
       CAST(count_if(ud.event_date = f.first_date) AS BIGINT) AS new_users,
       CAST(count_if(ud.event_date > f.first_date) AS BIGINT) AS returning_users
FROM ud JOIN firsts AS f USING (user_id)
GROUP BY ud.event_date
