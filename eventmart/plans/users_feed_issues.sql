-- Problems in the users feed by kind, with affected rows and distinct raw values.
WITH r AS (
    SELECT u.*, c.copies
    FROM users AS u
    LEFT JOIN (SELECT user_id, count(*) AS copies FROM users WHERE user_id IS NOT NULL GROUP BY user_id) AS c
      USING (user_id)
),
k AS (
    SELECT 'user_id_null' AS issue, user_id AS value FROM r WHERE user_id IS NULL
    UNION ALL SELECT 'signup_date_invalid', signup_date FROM r
      WHERE NOT coalesce(regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
         OR try_strptime(signup_date, '%Y-%m-%d') IS NULL
    UNION ALL SELECT 'country_missing', country FROM r WHERE country IS NULL OR country = ''
    UNION ALL SELECT 'country_not_code', country FROM r
      WHERE country <> '' AND NOT regexp_full_match(country, '[A-Z]{2}')
    UNION ALL SELECT 'id_repeated', user_id FROM r WHERE copies > 1
)
SELECT issue, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT value) AS BIGINT) AS distinct_values
FROM k GROUP BY issue
