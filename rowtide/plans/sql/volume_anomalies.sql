WITH arrivals AS (
    SELECT channel, date_trunc('hour', captured_at AT TIME ZONE 'UTC') AS hour_start, log_offset
    FROM change_log WHERE channel IS NOT NULL
),
hours AS (
    SELECT date_trunc('day', hour_start) + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT hour_start FROM arrivals)
),
grid AS (
    SELECT channel, unnest((SELECT list(DISTINCT hour_start) FROM hours)) AS hour_start
    FROM (SELECT DISTINCT channel FROM arrivals)
),
counts AS (
    SELECT channel, hour_start, count(log_offset) AS records
    FROM grid LEFT JOIN arrivals USING (channel, hour_start) GROUP BY channel, hour_start
)
SELECT channel, hour_start, records, median(records::DOUBLE) OVER peers AS usual,
    mad(records::DOUBLE) OVER peers AS spread
FROM counts
WINDOW peers AS (PARTITION BY channel, hour(hour_start), isodow(hour_start) > 5)
QUALIFY abs(records - usual) > 5 * greatest(spread, 1)
