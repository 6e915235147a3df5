WITH sent AS (
    SELECT captured_at AT TIME ZONE 'UTC' AS captured, (
        SELECT min(greatest(acked_at, captured_at)) AT TIME ZONE 'UTC' FROM delivery_receipts
        WHERE log_offset = routed.log_offset AND acked_at IS NOT NULL) AS delivered
    FROM routed WHERE profile = 'legacy'
),
in_minutes AS (
    SELECT captured, date_trunc('minute', captured) AS came, date_trunc('minute', delivered) AS went
    FROM sent
),
minutes AS (
    SELECT came AS minute_start FROM in_minutes UNION SELECT went FROM in_minutes WHERE went NOTNULL
)
SELECT minute_start,
    count(*) FILTER (came = minute_start) AS captured,
    count(*) FILTER (went = minute_start) AS delivered,
    count(*) FILTER (went > minute_start) AS waiting,
    min(in_minutes.captured) FILTER (went > minute_start) AS waiting_since,
    count(*) FILTER (went IS NULL) AS unconfirmed
FROM minutes JOIN in_minutes ON came <= minute_start
GROUP BY minute_start
