SELECT child.table_name, child.row_id, column_name, parent_table, child.texts[column_name] AS parent_id,
    CASE WHEN parent.op = 'd' THEN 'deleted' ELSE 'never_seen' END AS reason
FROM live_rows AS child
JOIN column_catalog ON column_catalog.table_name = child.table_name AND parent_table IS NOT NULL
LEFT JOIN last_changes AS parent
    ON parent.table_name = parent_table AND parent.row_id = child.texts[column_name]
WHERE parent_id IS NOT NULL AND coalesce(parent.op, 'd') = 'd'
