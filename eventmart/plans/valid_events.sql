-- uses: parsed_events
-- Valid landed events, typed, before deduplication.
SELECT
    user_id,
    episode_id,
    event_type,
    event_ts,
    CAST(event_ts_naive AS DATE) AS event_date,
    TRY_CAST(NULLIF(regexp_extract(CAST(duration AS VARCHAR),
        '^[ \t\n\r\f\x0B]*([+-]?[0-9]+)[ \t\n\r\f\x0B]*$', 1), '') AS INTEGER) AS duration,
    _ingest_ts,
    _source_file
FROM parsed_events
WHERE len(reject_reasons) = 0
