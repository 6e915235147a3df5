SELECT id, image.student_id AS student_id, image.admin_id AS admin_id, image.medium AS medium,
    image.duration_s AS duration_s, image.note AS note, op = 'd' AS is_deleted,
    log_offset AS last_offset
FROM follow_rows
QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_order DESC) = 1
