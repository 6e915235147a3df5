WITH days AS (
    SELECT epoch_ms(commit_ms)::DATE AS day, table_name, row_id, count(*) AS changes,
        list(op ORDER BY source_order) AS ops, list(log_offset ORDER BY source_order) AS offsets
    FROM row_changes WHERE commit_ms IS NOT NULL GROUP BY 1, 2, 3
)
SELECT day, table_name, row_id,
    CASE WHEN ops[-1] = 'd' THEN 'delete' WHEN ops[1] = 'c' THEN 'insert' ELSE 'update' END AS net_op,
    changes, offsets[1] AS first_offset, offsets[-1] AS last_offset
FROM days
WHERE NOT (ops[1] = 'c' AND ops[-1] = 'd')
