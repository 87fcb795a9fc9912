-- uses: silver_events, dim_users, dim_episodes
-- Silver rows whose user or episode id is missing from the dimensions, per day.
WITH u AS (
    SELECT event_date, 'user' AS kind, user_id AS id FROM silver_events
    WHERE user_id NOT IN (SELECT user_id FROM dim_users)
    UNION ALL
    SELECT event_date, 'episode' AS kind, episode_id AS id FROM silver_events
    WHERE episode_id NOT IN (SELECT episode_id FROM dim_episodes)
),
per_id AS (SELECT event_date, kind, id, count(*) AS n FROM u GROUP BY ALL)
SELECT event_date, kind, CAST(sum(n) AS BIGINT) AS unknown_rows, CAST(count(*) AS BIGINT) AS unknown_ids,
       arg_min(id, (-n, id)) AS top_id
FROM per_id
GROUP BY event_date, kind
