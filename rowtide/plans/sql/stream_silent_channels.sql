WITH arrivals AS (
    SELECT DISTINCT channel, captured_at AT TIME ZONE 'UTC' AS heard_at FROM change_log
)
SELECT channel, heard_at AS silent_from,
    lead(heard_at) OVER (PARTITION BY channel ORDER BY heard_at) AS resumed_at
FROM arrivals
WHERE channel IS NOT NULL
QUALIFY coalesce(resumed_at, (SELECT max(heard_at) FROM arrivals)) > heard_at + INTERVAL 45 MINUTES
