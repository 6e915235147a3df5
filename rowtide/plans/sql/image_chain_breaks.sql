WITH chained AS (
    SELECT *, lag(log_offset) OVER in_order AS previous_offset, lag(op) OVER in_order AS previous_op,
        lag(texts) OVER in_order AS previous_texts
    FROM row_changes WINDOW in_order AS (PARTITION BY table_name, row_id ORDER BY source_order)
),
mismatches AS (
    SELECT log_offset, string_agg(DISTINCT name, ',' ORDER BY name) AS differing
    FROM (
        SELECT *, unnest(map_keys(previous_texts) || map_keys(before_texts)) AS name
        FROM chained WHERE op IN ('u', 'd') AND previous_op != 'd' AND before IS NOT NULL
    )
    WHERE previous_texts[name] IS DISTINCT FROM before_texts[name]
    GROUP BY log_offset
)
SELECT log_offset, table_name, row_id, previous_offset,
    CASE WHEN op = 'c' AND previous_op != 'd' THEN 'create_on_live'
         WHEN op IN ('u', 'd') AND previous_op = 'd' THEN 'change_after_delete'
         WHEN differing IS NOT NULL THEN 'before_mismatch' END AS kind,
    differing
FROM chained LEFT JOIN mismatches USING (log_offset)
WHERE kind IS NOT NULL
