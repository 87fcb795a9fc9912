-- uses: silver_events
-- Plays and distinct listeners by ISO weekday and UTC hour, with share of all plays.
SELECT
    CAST(isodow(event_ts) AS INTEGER) AS day_of_week,
    CAST(hour(event_ts) AS INTEGER) AS hour_of_day,
    CAST(count(*) AS BIGINT) AS plays,
    CAST(count(DISTINCT user_id) AS BIGINT) AS listeners,
    count(*) / sum(count(*)) OVER () AS share
FROM silver_events
WHERE event_type = 'play'
GROUP BY 1, 2
