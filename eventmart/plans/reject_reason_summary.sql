-- uses: parsed_events
-- Quarantined rows per landing date and broken rule, against all landed rows.
WITH p AS (SELECT *, CAST(timezone('UTC', _ingest_ts) AS DATE) AS ingest_date FROM parsed_events),
landed AS (SELECT ingest_date, count(*) AS landed_rows FROM p GROUP BY ingest_date),
rejected AS (
    SELECT ingest_date, reason, count(*) AS rejected_rows
    FROM (SELECT ingest_date, unnest(reject_reasons) AS reason FROM p WHERE len(reject_reasons) > 0)
    GROUP BY ingest_date, reason
)
SELECT r.ingest_date, r.reason, CAST(r.rejected_rows AS BIGINT) AS rejected_rows,
       CAST(l.landed_rows AS BIGINT) AS landed_rows, r.rejected_rows / l.landed_rows AS rate
FROM rejected AS r JOIN landed AS l USING (ingest_date)
