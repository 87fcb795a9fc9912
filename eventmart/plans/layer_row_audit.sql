-- uses: silver_events, events_quarantine
-- Row counts of the bronze feeds and the silver outputs.
SELECT 'bronze_users' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM users
UNION ALL SELECT 'bronze_episodes', CAST(count(*) AS BIGINT) FROM episodes
UNION ALL SELECT 'bronze_events', CAST(count(*) AS BIGINT) FROM listen_events
UNION ALL SELECT 'silver_events', CAST(count(*) AS BIGINT) FROM silver_events
UNION ALL SELECT 'silver_events_rejected', CAST(count(*) AS BIGINT) FROM events_quarantine
