-- uses: dim_users
-- Users whose landed rows hold two or more distinct countries (NULL counting as one).
SELECT g.user_id, g.countries, g.has_null, g.landed_rows, d.country AS kept_country
FROM (
    SELECT user_id,
           list_sort(list_distinct(list(country) FILTER (WHERE country IS NOT NULL))) AS countries,
           bool_or(country IS NULL) AS has_null,
           CAST(count(*) AS BIGINT) AS landed_rows,
           count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS n_values
    FROM users WHERE user_id IS NOT NULL
    GROUP BY user_id
) AS g
LEFT JOIN dim_users AS d USING (user_id)
WHERE g.n_values >= 2
