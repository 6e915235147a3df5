SELECT entity_key, count(*) AS changes, count(*) FILTER (op = 'c') AS creates,
    count(*) FILTER (op = 'u') AS updates, count(*) FILTER (op = 'd') AS deletes,
    count(DISTINCT table_name) AS source_tables, last(table_name ORDER BY source_order) AS last_table,
    last(op ORDER BY source_order) AS last_op, last(log_offset ORDER BY source_order) AS last_offset
FROM row_changes
GROUP BY entity_key
