SELECT log_offset, entity_key AS old_key,
    CASE WHEN table_name IN ('crm_order', 'crm_qw_friend_info')
        THEN 'student_' || coalesce(texts['student_id'], 'null') ELSE entity_key END AS new_key,
    row_number() OVER (PARTITION BY new_key ORDER BY source_order) AS key_seq
FROM row_changes
