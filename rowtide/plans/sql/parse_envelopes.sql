SELECT log_offset, is_envelope, CASE WHEN is_envelope THEN coalesce(op, 'unknown') END AS op,
    db_name, table_name, ts_ms, commit_ms,
    CASE WHEN has_position THEN file_no END AS file_no,
    CASE WHEN has_position THEN pos END AS pos,
    CASE WHEN has_position THEN row_no END AS row_no,
    image_side, row_id
FROM envelopes
