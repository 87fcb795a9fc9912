-- uses: parsed_events
-- On-time, late and early-landed rows per event date.
SELECT CAST(event_ts_naive AS DATE) AS event_date,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(epoch_us(_ingest_ts) - epoch_us(event_ts) > 86400000000) AS BIGINT) AS late_rows,
       CAST(count_if(epoch_us(_ingest_ts) - epoch_us(event_ts) < 0) AS BIGINT) AS negative_delay_rows,
       max(epoch_us(_ingest_ts) - epoch_us(event_ts)) / 3600000000.0 AS max_delay_hours,
       count_if(epoch_us(_ingest_ts) - epoch_us(event_ts) > 86400000000) / count(*) AS late_share
FROM parsed_events
WHERE event_ts IS NOT NULL
GROUP BY 1
