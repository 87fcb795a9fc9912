-- Landed events with the parsed event time (UTC) and the list of broken rules.
SELECT
    e.*,
    timezone('UTC', t.ts_naive) AS event_ts,
    t.ts_naive AS event_ts_naive,
    list_filter([
        CASE WHEN e.user_id IS NULL THEN 'user_id_null' END,
        CASE WHEN e.episode_id IS NULL THEN 'episode_id_null' END,
        CASE WHEN NOT coalesce(e.event_type IN ('play', 'pause', 'seek', 'complete'), false)
             THEN 'event_type_invalid' END,
        CASE WHEN t.ts_naive IS NULL THEN 'timestamp_invalid' END
    ], lambda x: x IS NOT NULL) AS reject_reasons
FROM listen_events AS e,
LATERAL (
    SELECT CASE WHEN regexp_full_match(e."timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(e."timestamp", '%Y-%m-%dT%H:%M:%S') END AS ts_naive
) AS t
