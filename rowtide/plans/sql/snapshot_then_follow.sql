WITH messages AS (
    SELECT 'r' AS op, NULL::BIGINT AS log_offset, image FROM opening_rows
    UNION ALL
    SELECT op, log_offset, coalesce(after, before)
    FROM typed_change_records JOIN student_changes USING (log_offset)
    WHERE own_table = 'crm_student'
)
SELECT coalesce(key_prefix, 'crm_student_')
        || coalesce(to_json(image)->>coalesce(key_field, 'id'), 'null') AS msg_key,
    row_number() OVER (PARTITION BY msg_key ORDER BY log_offset NULLS FIRST) AS key_seq,
    op, log_offset, image.stage AS stage
FROM messages LEFT JOIN key_rules ON table_name = 'crm_student'
