-- uses: silver_events
-- Per-user listen events, mean event duration and exact distinct episodes.
SELECT
    user_id,
    country,
    CAST(count_if(event_type IN ('play', 'complete')) AS BIGINT) AS listen_events,
    avg(duration) AS avg_session_duration_seconds,
    CAST(count(DISTINCT episode_id) AS BIGINT) AS distinct_episodes
FROM silver_events
GROUP BY user_id, country
