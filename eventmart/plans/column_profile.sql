-- Rows, NULLs, min, max and distinct values per column of the landed events.
SELECT 'event_type' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count(event_type) AS BIGINT) AS null_count,
       min(event_type) AS min_value, max(event_type) AS max_value,
       CAST(count(DISTINCT event_type) AS BIGINT) AS distinct_count FROM listen_events
UNION ALL SELECT 'user_id', count(*), count(*) - count(user_id), min(user_id), max(user_id),
       count(DISTINCT user_id) FROM listen_events
UNION ALL SELECT 'episode_id', count(*), count(*) - count(episode_id), min(episode_id), max(episode_id),
       count(DISTINCT episode_id) FROM listen_events
UNION ALL SELECT 'timestamp', count(*), count(*) - count("timestamp"), min("timestamp"), max("timestamp"),
       count(DISTINCT "timestamp") FROM listen_events
UNION ALL SELECT 'duration', count(*), count(*) - count(duration), min(duration), max(duration),
       count(DISTINCT duration) FROM listen_events
UNION ALL SELECT '_source_file', count(*), count(*) - count(_source_file), min(_source_file), max(_source_file),
       count(DISTINCT _source_file) FROM listen_events
UNION ALL SELECT '_ingest_ts', count(*), count(*) - count(_ingest_ts),
       strftime(timezone('UTC', min(_ingest_ts)), '%Y-%m-%d %H:%M:%S.%f'),
       strftime(timezone('UTC', max(_ingest_ts)), '%Y-%m-%d %H:%M:%S.%f'),
       count(DISTINCT _ingest_ts) FROM listen_events
