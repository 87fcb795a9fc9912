-- uses: parsed_events
-- Every invalid landed event with its raw values, parsed time, lineage and reasons.
SELECT
    event_type,
    user_id,
    episode_id,
    "timestamp",
    CAST(duration AS VARCHAR) AS duration,
    event_ts,
    _ingest_ts,
    _source_file,
    reject_reasons
FROM parsed_events
WHERE len(reject_reasons) > 0
