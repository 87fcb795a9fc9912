-- Catalogue rows with problems that silently become NULL or drop out downstream.
WITH v AS (
    SELECT episode_id, count(DISTINCT (podcast_id, title, release_date, duration_seconds)) AS variants
    FROM episodes WHERE episode_id IS NOT NULL GROUP BY episode_id
),
t AS (
    SELECT e.*, v.variants,
        CASE WHEN regexp_full_match(e.release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(e.release_date, '%Y-%m-%d') END AS rd,
        TRY_CAST(NULLIF(regexp_extract(e.duration_seconds,
            '^[ \t\n\r\f\x0B]*([+-]?[0-9]+)[ \t\n\r\f\x0B]*$', 1), '') AS INTEGER) AS len
    FROM episodes AS e LEFT JOIN v USING (episode_id)
),
i AS (
    SELECT *, list_filter([
        CASE WHEN episode_id IS NULL THEN 'episode_id_null' END,
        CASE WHEN podcast_id IS NULL THEN 'podcast_id_null' END,
        CASE WHEN coalesce(title, '') = '' THEN 'title_missing' END,
        CASE WHEN rd IS NULL THEN 'release_date_invalid' END,
        CASE WHEN len IS NULL THEN 'length_invalid' END,
        CASE WHEN len <= 0 THEN 'length_not_positive' END,
        CASE WHEN variants > 1 THEN 'id_conflict' END
    ], lambda x: x IS NOT NULL) AS issues
    FROM t
)
SELECT episode_id, podcast_id, title, release_date, duration_seconds, _source_file, _ingest_ts, issues
FROM i WHERE len(issues) > 0
