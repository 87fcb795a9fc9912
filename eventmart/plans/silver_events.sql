-- uses: deduped_events, dim_users, dim_episodes
-- The wide silver table: deduplicated events enriched from both dimensions.
SELECT
    e.user_id,
    e.episode_id,
    p.podcast_id,
    e.event_type,
    e.event_ts,
    e.event_date,
    e.duration,
    u.country,
    u.signup_date,
    p.episode_title,
    p.release_date,
    p.episode_duration_seconds,
    e._ingest_ts,
    e._source_file
FROM deduped_events AS e
LEFT JOIN dim_users AS u ON e.user_id = u.user_id
LEFT JOIN dim_episodes AS p ON e.episode_id = p.episode_id
