-- uses: silver_events
-- Listens, listeners and reported listening seconds per country and day.
SELECT
    country,
    event_date,
    CAST(count(*) AS BIGINT) AS listens,
    CAST(count(DISTINCT user_id) AS BIGINT) AS listeners,
    CAST(coalesce(sum(duration), 0) AS BIGINT) AS listen_seconds,
    coalesce(sum(duration), 0) / count(DISTINCT user_id) AS avg_seconds_per_listener
FROM silver_events
WHERE event_type IN ('play', 'complete')
GROUP BY country, event_date
