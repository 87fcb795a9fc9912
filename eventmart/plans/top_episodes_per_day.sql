-- uses: gold_episode_daily
-- Per date, the three episodes with the most completes.
SELECT event_date, rank, episode_id, episode_title, complete_count, play_count
FROM (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY event_date
        ORDER BY complete_count DESC, episode_id ASC, episode_title ASC NULLS LAST) AS INTEGER) AS rank
    FROM gold_episode_daily
    WHERE complete_count > 0
)
WHERE rank <= 3
