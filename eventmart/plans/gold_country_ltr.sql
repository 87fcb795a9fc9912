-- uses: silver_events
-- Mean listen-through rate of eligible completes per country.
SELECT
    country,
    avg(CAST(duration AS DOUBLE) / episode_duration_seconds) AS avg_listen_through_rate,
    CAST(count(*) AS BIGINT) AS completions
FROM silver_events
WHERE event_type = 'complete' AND episode_duration_seconds > 0 AND duration IS NOT NULL
GROUP BY country
