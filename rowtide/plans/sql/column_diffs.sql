SELECT log_offset, column_name, table_name, row_id,
    before_texts[column_name] AS old_value, texts[column_name] AS new_value
FROM (
    SELECT *, unnest(list_distinct(map_keys(before_texts) || map_keys(texts))) AS column_name
    FROM row_changes WHERE op = 'u' AND before IS NOT NULL AND after IS NOT NULL
)
WHERE old_value IS DISTINCT FROM new_value
