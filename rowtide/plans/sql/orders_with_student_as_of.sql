SELECT o.log_offset, o.id AS order_id, o.image.student_id AS student_id,
    CASE WHEN s.op = 'd' THEN 'deleted' WHEN s.op IS NOT NULL THEN 'changed'
         WHEN opening.id IS NOT NULL THEN 'opening' ELSE 'unknown' END AS student_state,
    CASE student_state WHEN 'changed' THEN s.image.stage WHEN 'opening' THEN opening.image.stage
        END AS stage,
    CASE student_state WHEN 'changed' THEN s.image.admin_id WHEN 'opening' THEN opening.image.admin_id
        END AS admin_id
FROM order_rows AS o
LEFT JOIN student_rows AS s ON s.id = o.image.student_id AND s.place < o.place
LEFT JOIN opening_rows AS opening ON opening.id = o.image.student_id
QUALIFY row_number() OVER (PARTITION BY o.log_offset ORDER BY s.source_order DESC) = 1
