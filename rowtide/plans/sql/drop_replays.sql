SELECT min(log_offset) AS log_offset, table_name, row_id, arg_min(op, log_offset) AS op,
    count(*) - 1 AS replays, max(log_offset) AS last_offset
FROM change_records
GROUP BY table_name, row_id, file_no, pos, row_no
