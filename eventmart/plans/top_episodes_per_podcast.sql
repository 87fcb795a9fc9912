-- uses: silver_events
-- Each show's three most completed episodes.
SELECT podcast_id, rank, episode_id, completes, listeners
FROM (
    SELECT podcast_id, episode_id,
           CAST(count(*) AS BIGINT) AS completes,
           CAST(count(DISTINCT user_id) AS BIGINT) AS listeners,
           CAST(row_number() OVER (PARTITION BY podcast_id ORDER BY count(*) DESC, episode_id) AS INTEGER) AS rank
    FROM silver_events
    WHERE event_type = 'complete' AND podcast_id IS NOT NULL
    GROUP BY podcast_id, episode_id
)
WHERE rank <= 3
