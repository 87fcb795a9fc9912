-- uses: silver_events
-- Fourteen-day plays forecast per show: mean daily plays over the last 28 dates
-- times the weekday's mean over the last 56 dates relative to their overall mean.
WITH anchor AS (SELECT max(event_date) AS a FROM silver_events),
plays AS (SELECT podcast_id, event_date FROM silver_events WHERE event_type = 'play' AND podcast_id IS NOT NULL),
shows AS (SELECT DISTINCT podcast_id FROM plays),
grid AS (
    SELECT s.podcast_id, CAST(g.d AS DATE) AS event_date
    FROM shows AS s, anchor, generate_series(a - 55, a, INTERVAL 1 DAY) AS g(d)
),
filled AS (
    SELECT g.podcast_id, g.event_date, count(p.podcast_id) AS n
    FROM grid AS g LEFT JOIN plays AS p ON p.podcast_id = g.podcast_id AND p.event_date = g.event_date
    GROUP BY g.podcast_id, g.event_date
),
stats AS (
    SELECT podcast_id,
           avg(CASE WHEN event_date > (SELECT a FROM anchor) - 28 THEN n END) AS level,
           avg(n) AS season_mean
    FROM filled GROUP BY podcast_id
),
dow AS (SELECT podcast_id, isodow(event_date) AS dow, avg(n) AS dow_mean FROM filled GROUP BY 1, 2),
future AS (
    SELECT s.podcast_id, CAST(g.d AS DATE) AS forecast_date
    FROM shows AS s, anchor, generate_series(a + 1, a + 14, INTERVAL 1 DAY) AS g(d)
)
SELECT f.podcast_id, f.forecast_date, CAST(isodow(f.forecast_date) AS INTEGER) AS day_of_week,
       st.level * CASE WHEN st.season_mean > 0 THEN d.dow_mean / st.season_mean ELSE 1.0 END AS plays_forecast
FROM future AS f
JOIN stats AS st USING (podcast_id)
JOIN dow AS d ON d.podcast_id = f.podcast_id AND d.dow = isodow(f.forecast_date)
