-- uses: parsed_events, silver_events
-- Per landed event file: rows, rejects, survivors, repeats, event-time range.
WITH f AS (
    SELECT _source_file, count(*) AS landed_rows, count_if(len(reject_reasons) > 0) AS rejected_rows,
           min(event_ts) AS min_event_ts, max(event_ts) AS max_event_ts, min(_ingest_ts) AS ingest_ts
    FROM parsed_events GROUP BY _source_file
),
k AS (SELECT _source_file, count(*) AS silver_rows FROM silver_events GROUP BY _source_file)
SELECT f._source_file, CAST(f.landed_rows AS BIGINT) AS landed_rows,
       CAST(f.rejected_rows AS BIGINT) AS rejected_rows,
       CAST(coalesce(k.silver_rows, 0) AS BIGINT) AS silver_rows,
       CAST(f.landed_rows - f.rejected_rows - coalesce(k.silver_rows, 0) AS BIGINT) AS removed_as_repeats,
       f.min_event_ts, f.max_event_ts, f.ingest_ts
FROM f LEFT JOIN k USING (_source_file)
