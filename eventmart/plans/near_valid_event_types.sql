-- Invalid raw event types, and whether trimming and lower-casing would fix them.
SELECT event_type,
       lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS normalized,
       lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) IN ('play', 'pause', 'seek', 'complete')
           AS would_be_valid,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT _source_file) AS BIGINT) AS files
FROM listen_events
WHERE event_type IS NOT NULL AND event_type NOT IN ('play', 'pause', 'seek', 'complete')
GROUP BY event_type
