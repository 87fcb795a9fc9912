-- uses: silver_events
-- User-days with plays or completes of at least three distinct episodes.
SELECT user_id, event_date, CAST(count(DISTINCT episode_id) AS BIGINT) AS distinct_episodes_listened
FROM silver_events
WHERE event_type IN ('play', 'complete')
GROUP BY user_id, event_date
HAVING count(DISTINCT episode_id) >= 3
