WITH dated AS (
    SELECT id, source_order, make_timestamp(commit_ms * 1000)::DATE AS committed,
        {'stage': CASE WHEN op != 'd' THEN coalesce(image.stage, 'unknown') END} AS state
    FROM student_rows WHERE commit_ms IS NOT NULL
),
student_days AS (
    SELECT id, unnest((SELECT list(DISTINCT committed) FROM dated)) AS day
    FROM (SELECT id FROM dated UNION SELECT id FROM opening_rows)
),
states AS (
    SELECT day,
        {'stage': CASE WHEN any_value(opening_rows.id) NOTNULL
            THEN coalesce(any_value(image.stage), 'unknown') END} AS exported,
        coalesce(arg_max(state, source_order) FILTER (committed < day), exported).stage AS was,
        coalesce(arg_max(state, source_order) FILTER (committed <= day), exported).stage AS now
    FROM student_days
    LEFT JOIN dated ON dated.id = student_days.id
    LEFT JOIN opening_rows ON opening_rows.id = student_days.id
    GROUP BY student_days.id, day
)
SELECT day, stage,
    count(*) FILTER (was = stage) AS opening,
    count(*) FILTER (was IS DISTINCT FROM stage) AS entered,
    count(*) FILTER (now IS DISTINCT FROM stage) AS exited,
    count(*) FILTER (now = stage) AS closing
FROM (SELECT *, unnest(list_distinct([was, now])) AS stage FROM states)
GROUP BY day, stage
