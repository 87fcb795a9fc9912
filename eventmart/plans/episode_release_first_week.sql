-- uses: silver_events, dim_episodes
-- Listens and listeners in each catalogued episode's first seven days.
SELECT
    d.episode_id,
    d.podcast_id,
    d.release_date,
    CAST(count_if(s.event_type IN ('play', 'complete') AND s.event_date BETWEEN d.release_date AND d.release_date + 6) AS BIGINT)
        AS first_week_listens,
    CAST(count(DISTINCT CASE WHEN s.event_type IN ('play', 'complete')
        AND s.event_date BETWEEN d.release_date AND d.release_date + 6 THEN s.user_id END) AS BIGINT)
        AS first_week_listeners,
    CAST(count_if(s.event_date < d.release_date) AS BIGINT) AS pre_release_events
FROM dim_episodes AS d JOIN silver_events AS s ON s.episode_id = d.episode_id
WHERE d.release_date IS NOT NULL
GROUP BY d.episode_id, d.podcast_id, d.release_date
