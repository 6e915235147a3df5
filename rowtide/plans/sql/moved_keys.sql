SELECT log_offset, table_name, row_id, before_key AS old_key, entity_key AS new_key
FROM row_changes
WHERE op = 'u' AND before IS NOT NULL AND after IS NOT NULL AND before_key != entity_key
