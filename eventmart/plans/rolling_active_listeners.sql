-- uses: silver_events
-- Daily, 7-day and 28-day distinct active users for every date of the span.
WITH ud AS (SELECT DISTINCT user_id, event_date FROM silver_events),
cal AS (
    SELECT CAST(d AS DATE) AS event_date
    FROM (SELECT min(event_date) AS lo, max(event_date) AS hi FROM ud),
         generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)
)
SELECT
    c.event_date,
    CAST(count(DISTINCT CASE WHEN u.event_date = c.event_date THEN u.user_id END) AS BIGINT) AS dau,
    CAST(count(DISTINCT CASE WHEN u.event_date > c.event_date - 7 THEN u.user_id END) AS BIGINT) AS wau,
    CAST(count(DISTINCT u.user_id) AS BIGINT) AS mau,
    count(DISTINCT CASE WHEN u.event_date = c.event_date THEN u.user_id END)
        / nullif(count(DISTINCT u.user_id), 0) AS stickiness
FROM cal AS c
LEFT JOIN ud AS u ON u.event_date <= c.event_date AND u.event_date > c.event_date - 28
GROUP BY c.event_date
