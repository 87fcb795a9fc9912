-- Type-2 history of each user's country: a new version at each landing instant
-- whose resolved country differs from the previous instant's.
WITH typed AS (
    SELECT user_id, country, _ingest_ts, _source_file,
        CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END AS signup_date
    FROM users WHERE user_id IS NOT NULL
),
snap AS (
    SELECT user_id, _ingest_ts, country FROM typed
    QUALIFY row_number() OVER (PARTITION BY user_id, _ingest_ts
        ORDER BY signup_date ASC NULLS LAST, country ASC NULLS LAST, _source_file ASC NULLS LAST) = 1
),
changes AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY _ingest_ts) AS k,
           lag(country) OVER (PARTITION BY user_id ORDER BY _ingest_ts) AS prev_country
    FROM snap
),
versions AS (
    SELECT user_id, country, _ingest_ts AS valid_from FROM changes
    WHERE k = 1 OR prev_country IS DISTINCT FROM country
)
SELECT user_id, country, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) IS NULL AS is_current
FROM versions
