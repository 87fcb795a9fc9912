-- uses: silver_events, dim_users
-- Share of each signup month's users active in each calendar month.
WITH cohorts AS (
    SELECT date_trunc('month', signup_date) AS cohort_month, count(*) AS cohort_size
    FROM dim_users WHERE signup_date IS NOT NULL GROUP BY 1
),
active AS (
    SELECT date_trunc('month', u.signup_date) AS cohort_month,
           date_trunc('month', s.event_date) AS activity_month,
           count(DISTINCT s.user_id) AS active_users
    FROM silver_events AS s JOIN dim_users AS u ON s.user_id = u.user_id
    WHERE u.signup_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT CAST(a.cohort_month AS DATE) AS cohort_month, CAST(a.activity_month AS DATE) AS activity_month,
       CAST(c.cohort_size AS BIGINT) AS cohort_size, CAST(a.active_users AS BIGINT) AS active_users,
       a.active_users / c.cohort_size AS retention
FROM active AS a JOIN cohorts AS c USING (cohort_month)
