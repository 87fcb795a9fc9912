-- Conformed episodes: one row per non-NULL id, latest landing winning.
SELECT episode_id, podcast_id, episode_title, release_date, episode_duration_seconds
FROM (
    SELECT
        episode_id,
        podcast_id,
        title AS episode_title,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS release_date,
        TRY_CAST(NULLIF(regexp_extract(duration_seconds,
            '^[ \t\n\r\f\x0B]*([+-]?[0-9]+)[ \t\n\r\f\x0B]*$', 1), '') AS INTEGER)
            AS episode_duration_seconds,
        _ingest_ts,
        _source_file
    FROM episodes
    WHERE episode_id IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY episode_id
    ORDER BY _ingest_ts DESC NULLS LAST, podcast_id ASC NULLS LAST, episode_title ASC NULLS LAST,
             release_date ASC NULLS LAST, episode_duration_seconds ASC NULLS LAST,
             _source_file ASC NULLS LAST
) = 1
