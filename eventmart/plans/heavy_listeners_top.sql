-- uses: gold_user_engagement_exact
-- The 100 users with the most listen events, ranked.
SELECT
    CAST(row_number() OVER (ORDER BY listen_events DESC, user_id ASC, country ASC NULLS LAST) AS INTEGER) AS rank,
    user_id, country, listen_events, distinct_episodes
FROM gold_user_engagement_exact
ORDER BY rank
LIMIT 100
