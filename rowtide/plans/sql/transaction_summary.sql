SELECT gtid, count(*) AS changes, count(*) FILTER (op = 'd') AS deletes,
    string_agg(DISTINCT table_name, ',' ORDER BY table_name) AS table_names,
    count(DISTINCT entity_key) AS entity_keys, max(commit_ms) AS commit_ms,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM row_changes
WHERE gtid IS NOT NULL
GROUP BY gtid
