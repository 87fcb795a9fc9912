-- uses: silver_events, dim_episodes
-- Catalogued, listened and never-listened episodes per show, with lengths.
SELECT
    podcast_id,
    CAST(count(*) AS BIGINT) AS catalogue_episodes,
    CAST(count_if(listened) AS BIGINT) AS listened_episodes,
    CAST(count(*) - count_if(listened) AS BIGINT) AS never_listened,
    avg(CASE WHEN episode_duration_seconds > 0 THEN episode_duration_seconds END) AS avg_length_seconds,
    CAST(count_if(episode_duration_seconds IS NULL OR episode_duration_seconds <= 0) AS BIGINT)
        AS invalid_length_episodes
FROM (
    SELECT d.*, d.episode_id IN (
        SELECT episode_id FROM silver_events WHERE event_type IN ('play', 'complete')
    ) AS listened
    FROM dim_episodes AS d
    WHERE d.podcast_id IS NOT NULL
)
GROUP BY podcast_id
