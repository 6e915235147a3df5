SELECT log_offset, table_name, row_id, op, entity_key FROM row_changes
