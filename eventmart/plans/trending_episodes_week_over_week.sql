-- uses: silver_events
-- Episodes whose plays grew most in the latest seven days against the seven before.
WITH anchor AS (SELECT max(event_date) AS a FROM silver_events),
weekly AS (
    SELECT episode_id,
        count_if(event_date BETWEEN a - 6 AND a) AS this_week,
        count_if(event_date BETWEEN a - 13 AND a - 7) AS last_week
    FROM silver_events, anchor
    WHERE event_type = 'play'
    GROUP BY episode_id
)
SELECT CAST(row_number() OVER (ORDER BY growth DESC NULLS FIRST, this_week DESC, episode_id) AS INTEGER) AS rank,
       episode_id, this_week, last_week, growth
FROM (
    SELECT episode_id, CAST(this_week AS BIGINT) AS this_week, CAST(last_week AS BIGINT) AS last_week,
           CASE WHEN last_week > 0 THEN (this_week - last_week) / last_week END AS growth
    FROM weekly WHERE this_week >= 10
)
ORDER BY rank
LIMIT 20
