-- uses: silver_events
-- Daily plays, completes, listeners, listening seconds and episodes per show.
SELECT podcast_id, event_date,
    CAST(count_if(event_type = 'play') AS BIGINT) AS plays,
    CAST(count_if(event_type = 'complete') AS BIGINT) AS completes,
    CAST(count(DISTINCT CASE WHEN event_type IN ('play', 'complete') THEN user_id END) AS BIGINT) AS listeners,
    CAST(coalesce(sum(CASE WHEN event_type IN ('play', 'complete') THEN duration END), 0) AS BIGINT) AS listen_seconds,
    CAST(count(DISTINCT episode_id) AS BIGINT) AS episodes
FROM silver_events
GROUP BY podcast_id, event_date
