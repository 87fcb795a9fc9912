-- uses: gold_episode_daily
-- Episode-days with at least 20 plays and z >= 3 against the previous 28 dates
-- (missing dates count 0), or a flat baseline that the day exceeds.
WITH daily AS (
    SELECT episode_id, event_date, CAST(sum(play_count) AS BIGINT) AS plays
    FROM gold_episode_daily GROUP BY episode_id, event_date
),
base AS (
    SELECT d.episode_id, d.event_date, d.plays,
           coalesce(sum(b.plays), 0) AS s,
           coalesce(sum(b.plays * b.plays), 0) AS sq
    FROM daily AS d
    LEFT JOIN daily AS b
      ON b.episode_id = d.episode_id AND b.event_date >= d.event_date - 28 AND b.event_date < d.event_date
    GROUP BY d.episode_id, d.event_date, d.plays
),
scored AS (
    SELECT episode_id, event_date, plays, s / 28.0 AS baseline_mean,
           sqrt(CAST(sq * 28 - s * s AS DOUBLE)) / 28.0 AS baseline_stddev,
           sq * 28 - s * s AS spread
    FROM base
)
SELECT episode_id, event_date, plays, baseline_mean, baseline_stddev,
       CASE WHEN spread > 0 THEN (plays - baseline_mean) / baseline_stddev END AS z
FROM scored
WHERE plays >= 20
  AND ((spread > 0 AND (plays - baseline_mean) / baseline_stddev >= 3)
       OR (spread = 0 AND plays > baseline_mean))
