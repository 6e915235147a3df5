SELECT log_offset, msg_key, key_kind, table_name, size_bytes,
    is_envelope AND source_type IS NULL AS missing_source,
    is_envelope AND image_side IS NULL AS missing_image,
    key_kind = 'error' AS failed
FROM keyed
