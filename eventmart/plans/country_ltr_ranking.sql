-- uses: gold_country_ltr
-- Countries by listen-through percentage, rounded half away from zero on the
-- shortest decimal form of the value.
SELECT
    country,
    CAST(round(CAST(CAST(avg_listen_through_rate * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)
        AS avg_ltr_percentage,
    completions AS total_completed_episodes
FROM gold_country_ltr
WHERE completions >= 1
ORDER BY avg_ltr_percentage DESC, country ASC NULLS LAST
