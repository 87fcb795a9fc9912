-- uses: silver_events
-- Listens per show and country and the country's share of the show's listens.
SELECT podcast_id, country,
       CAST(count(*) AS BIGINT) AS listens,
       CAST(count(DISTINCT user_id) AS BIGINT) AS listeners,
       count(*) / sum(count(*)) OVER (PARTITION BY podcast_id) AS share
FROM silver_events
WHERE event_type IN ('play', 'complete')
GROUP BY podcast_id, country
