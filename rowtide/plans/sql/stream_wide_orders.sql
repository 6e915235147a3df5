WITH live_orders AS (
    SELECT id, image FROM order_rows
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_order DESC) = 1 AND op != 'd'
)
SELECT o.id AS order_id, o.image.student_id AS student_id, o.image.status AS status,
    o.image.amount AS amount, s.id IS NOT NULL AS student_found, s.image.name AS student_name,
    s.image.stage AS stage, s.image.admin_id AS admin_id
FROM live_orders AS o LEFT JOIN current_students AS s ON s.id = o.image.student_id
