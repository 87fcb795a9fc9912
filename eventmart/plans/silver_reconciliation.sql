-- uses: parsed_events, silver_events, dim_users, dim_episodes
-- Conservation check: landed = quarantined + valid; valid = duplicates + silver.
SELECT
    CAST(l.landed AS BIGINT) AS landed_rows,
    CAST(l.quarantined AS BIGINT) AS quarantined_rows,
    CAST(l.valid AS BIGINT) AS valid_rows,
    CAST(l.valid - s.silver AS BIGINT) AS duplicates_removed,
    CAST(s.silver AS BIGINT) AS silver_rows,
    CAST(s.unknown_users AS BIGINT) AS unknown_user_rows,
    CAST(s.unknown_episodes AS BIGINT) AS unknown_episode_rows,
    l.landed = l.quarantined + l.valid AS balanced
FROM (
    SELECT count(*) AS landed, count_if(len(reject_reasons) > 0) AS quarantined,
           count_if(len(reject_reasons) = 0) AS valid
    FROM parsed_events
) AS l,
(
    SELECT count(*) AS silver,
           count_if(user_id NOT IN (SELECT user_id FROM dim_users)) AS unknown_users,
           count_if(episode_id NOT IN (SELECT episode_id FROM dim_episodes)) AS unknown_episodes
    FROM silver_events
) AS s
