-- uses: silver_events
-- Sessions split by more than 30 minutes of inactivity, summarised by start date.
WITH marked AS (
    SELECT user_id, event_ts, episode_id, event_type,
        CASE WHEN lag(event_ts) OVER w IS NULL
               OR epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS is_start
    FROM silver_events
    WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, episode_id, event_type)
),
numbered AS (
    SELECT *, sum(is_start) OVER (PARTITION BY user_id ORDER BY event_ts, episode_id, event_type
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM marked
),
sessions AS (
    SELECT user_id, session_no, min(event_ts) AS session_start, max(event_ts) AS session_end,
           count(*) AS events, count(DISTINCT episode_id) AS episodes
    FROM numbered GROUP BY user_id, session_no
)
SELECT CAST(timezone('UTC', session_start) AS DATE) AS session_date,
       CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       avg(events) AS avg_events,
       avg((epoch_us(session_end) - epoch_us(session_start)) / 1000000.0) AS avg_length_seconds,
       CAST(count_if(episodes >= 2) AS BIGINT) AS multi_episode_sessions
FROM sessions
GROUP BY 1
