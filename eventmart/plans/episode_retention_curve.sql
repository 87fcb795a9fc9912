-- uses: silver_events
-- Listeners of each episode who got as far as each tenth of its length.
WITH reach AS (
    SELECT episode_id, user_id, max(duration) AS reach, max(episode_duration_seconds) AS length
    FROM silver_events
    WHERE event_type IN ('play', 'complete') AND duration IS NOT NULL AND episode_duration_seconds > 0
    GROUP BY episode_id, user_id
)
SELECT
    episode_id,
    CAST(percent AS INTEGER) AS reached_percent,
    CAST(count(*) FILTER (CAST(reach AS BIGINT) * 100 >= CAST(length AS BIGINT) * percent) AS BIGINT) AS listeners,
    count(*) FILTER (CAST(reach AS BIGINT) * 100 >= CAST(length AS BIGINT) * percent) / count(*) AS share
FROM reach CROSS JOIN range(10, 101, 10) AS steps (percent)
GROUP BY episode_id, percent
