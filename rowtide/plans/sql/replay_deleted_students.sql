SELECT msg_key, row_number() OVER (PARTITION BY msg_key ORDER BY log_offset) AS key_seq, log_offset,
    coalesce(nullif(table_name, ''), 'unknown_table') AS table_name, payload
FROM routed
WHERE profile = 'main'
QUALIFY bool_or(routed.table_name = 'crm_student' AND op = 'd' AND row_id IS NOT NULL)
    OVER (PARTITION BY msg_key)
