SELECT table_name, row_id, entity_key, log_offset, op, changes, image::VARCHAR AS image
FROM live_rows
