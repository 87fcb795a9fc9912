-- uses: gold_episode_daily
-- Top 10 episodes by completions over the 8 dates ending at the latest mart date.
SELECT
    episode_id,
    episode_title,
    CAST(sum(complete_count) AS BIGINT) AS total_completions,
    CAST(sum(play_count) AS BIGINT) AS total_plays
FROM gold_episode_daily
WHERE event_date >= (SELECT max(event_date) - INTERVAL 7 DAY FROM gold_episode_daily)
GROUP BY episode_id, episode_title
ORDER BY total_completions DESC, episode_id ASC, episode_title ASC NULLS LAST
LIMIT 10
