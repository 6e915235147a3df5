WITH pauses AS (
    SELECT entity_key, table_name, commit_ms,
        commit_ms - lag(commit_ms) OVER (PARTITION BY entity_key ORDER BY commit_ms) AS pause_ms
    FROM row_changes WHERE commit_ms IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause_ms > 30 * 60000)
        OVER (PARTITION BY entity_key ORDER BY commit_ms) AS session
    FROM pauses
)
SELECT entity_key, min(commit_ms) AS start_ms, max(commit_ms) AS end_ms, count(*) AS changes,
    count(DISTINCT table_name) AS source_tables
FROM numbered
GROUP BY entity_key, session
