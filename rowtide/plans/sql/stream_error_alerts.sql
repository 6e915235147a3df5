SELECT window_start, count(*) AS records, count(*) FILTER (key_kind = 'error') AS errors,
    errors / records AS error_share
FROM (
    SELECT key_kind, time_bucket(INTERVAL 15 MINUTES, captured_at AT TIME ZONE 'UTC')
        - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM keyed WHERE payload IS NOT NULL
)
GROUP BY window_start
HAVING records >= 5 AND errors * 10 >= records
