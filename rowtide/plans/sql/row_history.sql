SELECT id AS order_id, row_number() OVER (PARTITION BY id ORDER BY source_order) AS version,
    log_offset, image.status AS status, image.amount AS amount, commit_ms AS valid_from_ms,
    valid_to_ms, ended_by, ended_by IS NULL AS is_current
FROM (
    SELECT *, lead(op) OVER in_order AS ended_by, lead(commit_ms) OVER in_order AS valid_to_ms
    FROM order_rows WINDOW in_order AS (PARTITION BY id ORDER BY source_order)
)
WHERE op != 'd'
