-- uses: silver_events
-- What listeners play next after each episode, within 24 hours.
WITH plays AS (
    SELECT
        user_id, episode_id, event_ts,
        lead(episode_id) OVER following AS next_episode_id,
        lead(event_ts) OVER following AS next_ts
    FROM silver_events
    WHERE event_type = 'play'
    WINDOW following AS (PARTITION BY user_id ORDER BY event_ts, episode_id)
)
SELECT
    episode_id,
    next_episode_id,
    CAST(count(*) AS BIGINT) AS transitions,
    CAST(count(DISTINCT user_id) AS BIGINT) AS listeners,
    count(*) / sum(count(*)) OVER (PARTITION BY episode_id) AS share
FROM plays
WHERE next_episode_id <> episode_id AND next_ts <= event_ts + INTERVAL 24 HOURS
GROUP BY episode_id, next_episode_id
