WITH marked AS (
    SELECT log_offset, captured_at,
        min(log_offset) OVER (PARTITION BY table_name, row_id, file_no, pos, row_no) AS original
    FROM change_records
),
in_runs AS (
    SELECT *, max(log_offset) FILTER (log_offset = original) OVER (ORDER BY log_offset) AS last_new
    FROM marked
)
SELECT min(log_offset) AS first_offset, max(log_offset) AS last_offset,
    min(captured_at) AS started_at, count(*) AS replays, min(original) AS rewound_to
FROM in_runs WHERE log_offset != original
GROUP BY last_new
