-- uses: silver_events
-- Daily active and listening users, events, plays and completes.
SELECT
    event_date,
    CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
    CAST(count(DISTINCT CASE WHEN event_type IN ('play', 'complete') THEN user_id END) AS BIGINT) AS listening_users,
    CAST(count(*) AS BIGINT) AS events,
    CAST(count_if(event_type = 'play') AS BIGINT) AS plays,
    CAST(count_if(event_type = 'complete') AS BIGINT) AS completes
FROM silver_events
GROUP BY event_date
