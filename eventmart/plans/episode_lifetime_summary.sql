-- uses: silver_events, dim_episodes
-- Lifetime plays, completes, listeners and dates per listened episode.
SELECT
    s.episode_id,
    max(s.episode_title) AS episode_title,
    CAST(count_if(s.event_type = 'play') AS BIGINT) AS plays,
    CAST(count_if(s.event_type = 'complete') AS BIGINT) AS completes,
    CAST(count(DISTINCT CASE WHEN s.event_type IN ('play', 'complete') THEN s.user_id END) AS BIGINT) AS listeners,
    CAST(count(*) AS BIGINT) AS events,
    min(s.event_date) AS first_date,
    max(s.event_date) AS last_date,
    s.episode_id IN (SELECT episode_id FROM dim_episodes) AS in_catalogue
FROM silver_events AS s
GROUP BY s.episode_id
