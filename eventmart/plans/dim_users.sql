-- Conformed users: one row per non-NULL id, latest landing winning.
SELECT user_id, signup_date, country
FROM (
    SELECT
        user_id,
        CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END AS signup_date,
        country,
        _ingest_ts,
        _source_file
    FROM users
    WHERE user_id IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY _ingest_ts DESC NULLS LAST, signup_date ASC NULLS LAST,
             country ASC NULLS LAST, _source_file ASC NULLS LAST
) = 1
