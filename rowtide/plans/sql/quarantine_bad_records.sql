SELECT log_offset,
    CASE
        WHEN payload IS NULL OR payload = 'null' THEN 'tombstone'
        WHEN NOT is_envelope THEN 'unreadable'
        WHEN source_type IS DISTINCT FROM 'OBJECT' THEN 'no_source'
        WHEN db_name IS DISTINCT FROM 'crm' THEN 'other_database'
        WHEN table_name IS NULL OR table_name = '' THEN 'no_table'
        WHEN op IS NULL OR op NOT IN ('c', 'u', 'd', 'r') THEN 'bad_op'
        WHEN NOT has_position THEN 'no_position'
        WHEN image IS NULL THEN 'no_image'
        ELSE 'no_id'
    END AS reason,
    payload
FROM envelopes
WHERE log_offset NOT IN (SELECT log_offset FROM change_records)
