-- uses: silver_events
-- Eligible completions, mean listen-through and full-listen share per episode.
SELECT
    episode_id,
    max(episode_title) AS episode_title,
    CAST(count(*) AS BIGINT) AS completions,
    avg(CAST(duration AS DOUBLE) / episode_duration_seconds) AS avg_listen_through_rate,
    avg(CASE WHEN CAST(duration AS DOUBLE) / episode_duration_seconds >= 1.0 THEN 1.0 ELSE 0.0 END)
        AS full_listen_share
FROM silver_events
WHERE event_type = 'complete' AND episode_duration_seconds > 0 AND duration IS NOT NULL
GROUP BY episode_id
