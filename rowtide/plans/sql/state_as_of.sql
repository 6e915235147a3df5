WITH earlier AS (
    SELECT * FROM follow_rows WHERE commit_ms < epoch_ms(TIMESTAMP '2025-03-17')
),
deciding AS (
    SELECT id, image, 'applied' AS basis, log_offset FROM earlier
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_order DESC) = 1 AND op != 'd'
    UNION ALL
    SELECT id, before, 'undone', log_offset FROM follow_rows
    WHERE commit_ms IS NOT NULL AND id NOT IN (SELECT id FROM earlier)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_order) = 1
        AND op IN ('u', 'd') AND before IS NOT NULL
)
SELECT id, image.student_id AS student_id, image.admin_id AS admin_id, image.medium AS medium,
    image.note AS note, basis, log_offset
FROM deciding
