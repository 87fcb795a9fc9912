-- uses: parsed_events, silver_events, dim_users, dim_episodes
-- Feed health per landing day.
WITH l AS (
    SELECT CAST(timezone('UTC', _ingest_ts) AS DATE) AS ingest_date, count(*) AS landed_rows,
           count_if(len(reject_reasons) > 0) AS rejected_rows
    FROM parsed_events GROUP BY 1
),
s AS (
    SELECT CAST(timezone('UTC', _ingest_ts) AS DATE) AS ingest_date, count(*) AS silver_rows,
           count_if(user_id NOT IN (SELECT user_id FROM dim_users)) AS unknown_user_rows,
           count_if(episode_id NOT IN (SELECT episode_id FROM dim_episodes)) AS unknown_episode_rows
    FROM silver_events GROUP BY 1
)
SELECT l.ingest_date, CAST(l.landed_rows AS BIGINT) AS landed_rows,
       CAST(l.rejected_rows AS BIGINT) AS rejected_rows,
       CAST(coalesce(s.silver_rows, 0) AS BIGINT) AS silver_rows,
       CAST(l.landed_rows - l.rejected_rows - coalesce(s.silver_rows, 0) AS BIGINT) AS repeats_removed,
       CAST(coalesce(s.unknown_user_rows, 0) AS BIGINT) AS unknown_user_rows,
       CAST(coalesce(s.unknown_episode_rows, 0) AS BIGINT) AS unknown_episode_rows,
       (l.landed_rows - l.rejected_rows) / l.landed_rows AS valid_share
FROM l LEFT JOIN s USING (ingest_date)
