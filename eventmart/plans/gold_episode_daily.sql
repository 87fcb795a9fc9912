-- uses: silver_events
-- Daily plays, completes and mean reported duration per episode.
SELECT
    episode_id,
    episode_title,
    event_date,
    CAST(count_if(event_type = 'play') AS BIGINT) AS play_count,
    CAST(count_if(event_type = 'complete') AS BIGINT) AS complete_count,
    avg(duration) AS avg_duration_seconds
FROM silver_events
GROUP BY episode_id, episode_title, event_date
