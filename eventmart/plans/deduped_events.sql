-- uses: valid_events
-- One valid event per key: latest landing, then smallest duration, then source file.
SELECT *
FROM valid_events
QUALIFY row_number() OVER (
    PARTITION BY user_id, episode_id, event_type, event_ts
    ORDER BY _ingest_ts DESC NULLS LAST, duration ASC NULLS LAST, _source_file ASC NULLS LAST
) = 1
