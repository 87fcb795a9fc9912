-- uses: silver_events
-- Each listener's first listen, its episode, and days from signup.
SELECT user_id, event_ts AS first_listen_ts, episode_id AS first_episode_id, country, signup_date,
       CAST(CAST(event_ts AS DATE) - signup_date AS INTEGER) AS days_to_first_listen
FROM silver_events
WHERE event_type IN ('play', 'complete')
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts, episode_id) = 1
