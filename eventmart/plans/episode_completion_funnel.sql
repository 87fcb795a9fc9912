-- uses: silver_events
-- Players, completers and users completing after their first play, per episode.
SELECT
    episode_id,
    CAST(count(DISTINCT CASE WHEN event_type = 'play' THEN user_id END) AS BIGINT) AS players,
    CAST(count(DISTINCT CASE WHEN event_type = 'complete' THEN user_id END) AS BIGINT) AS completers,
    CAST(count(DISTINCT CASE WHEN event_type = 'complete' AND event_ts >= first_play THEN user_id END) AS BIGINT)
        AS completed_after_play,
    count(DISTINCT CASE WHEN event_type = 'complete' AND event_ts >= first_play THEN user_id END)
        / nullif(count(DISTINCT CASE WHEN event_type = 'play' THEN user_id END), 0) AS completion_rate
FROM (
    SELECT *, min(CASE WHEN event_type = 'play' THEN event_ts END)
        OVER (PARTITION BY episode_id, user_id) AS first_play
    FROM silver_events
    WHERE event_type IN ('play', 'complete')
)
GROUP BY episode_id
