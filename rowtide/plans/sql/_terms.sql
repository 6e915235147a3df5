-- The terms that the statements share.
WITH documents_of_log AS (
    SELECT *,
        (captured_at AT TIME ZONE 'UTC')::DATE AS captured_day,
        coalesce(strlen(payload), 0) AS size_bytes,
        CASE WHEN json_valid(payload)
            THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM change_log
),
members AS (
    SELECT *,
        doc IS NOT NULL AS is_envelope,
        doc->>'$.op' AS op,
        doc->>'$.ts_ms' AS ts_text,
        nullif(json_type(doc, '$.source'), 'NULL') AS source_type,
        doc->>'$.source.db' AS db_name,
        doc->>'$.source.table' AS table_name,
        doc->>'$.source.file' AS file_text,
        doc->>'$.source.pos' AS pos_text,
        doc->>'$.source.row' AS row_text,
        doc->>'$.source.ts_ms' AS commit_text,
        doc->>'$.source.gtid' AS gtid,
        CASE WHEN json_type(doc, '$.before') = 'OBJECT' THEN doc->'$.before' END AS before,
        CASE WHEN json_type(doc, '$.after') = 'OBJECT' THEN doc->'$.after' END AS after,
        CASE WHEN json_type(doc, '$.after') != 'NULL' THEN 'after'
             WHEN json_type(doc, '$.before') != 'NULL' THEN 'before' END AS image_side
    FROM documents_of_log
),
numbers AS (
    SELECT *,
        CASE image_side WHEN 'after' THEN after ELSE before END AS image,
        try_cast(regexp_extract(file_text, '\.(-?[0-9]+)$', 1) AS BIGINT) AS file_no,
        try_cast(regexp_extract(pos_text, '^-?[0-9]+$') AS BIGINT) AS pos,
        try_cast(regexp_extract(row_text, '^-?[0-9]+$') AS BIGINT) AS row_no,
        try_cast(regexp_extract(ts_text, '^-?[0-9]+$') AS BIGINT) AS ts_ms,
        try_cast(regexp_extract(commit_text, '^-?[0-9]+$') AS BIGINT) AS source_ms
    FROM members
),
envelopes AS (
    SELECT numbers.*,
        file_no IS NOT NULL AND pos IS NOT NULL AND row_no IS NOT NULL AS has_position,
        CASE WHEN source_ms > 0 AND source_ms < 253402300800000 THEN source_ms END AS commit_ms,
        image->>'$.id' AS row_id,
        from_json(image, '"MAP(VARCHAR, VARCHAR)"') AS texts,
        from_json(before, '"MAP(VARCHAR, VARCHAR)"') AS before_texts,
        key_rules.table_name IS NOT NULL AS has_rule,
        coalesce(key_prefix, coalesce(nullif(numbers.table_name, ''), 'unknown_table') || '_') AS prefix,
        coalesce(key_field, 'id') AS field,
        prefix || coalesce(texts[field], 'null') AS entity_key,
        prefix || coalesce(before_texts[field], 'null') AS before_key,
        CASE WHEN ts_text IS NOT NULL AND ts_ms IS DISTINCT FROM 0 THEN ts_ms
             WHEN commit_text IS NULL THEN 0 ELSE source_ms END AS key_ms
    FROM numbers LEFT JOIN key_rules ON numbers.table_name = key_rules.table_name
),
keyed AS (
    SELECT *,
        CASE
            WHEN NOT is_envelope OR source_type != 'OBJECT' THEN 'error'
            WHEN image_side IS NOT NULL AND image IS NULL THEN 'error'
            WHEN image IS NOT NULL AND has_rule THEN 'rule'
            WHEN image IS NOT NULL THEN 'default'
            WHEN key_ms IS NULL THEN 'error'
            WHEN file_text != '' OR pos_text IS NOT NULL OR row_text IS NOT NULL OR key_ms != 0
                THEN 'position'
            ELSE 'content'
        END AS key_kind,
        CASE key_kind
            WHEN 'error' THEN 'error-' || sha256(coalesce(payload, 'null'))[:16]
            WHEN 'content' THEN 'unknown-' || sha256(payload)[:16]
            WHEN 'position' THEN concat_ws('-', 'unknown', key_ms, coalesce(file_text, 'null'),
                coalesce(pos_text, 'null'), coalesce(row_text, 'null'), coalesce(op, 'null'))
            ELSE entity_key
        END AS msg_key
    FROM envelopes
),
topics AS (
    SELECT profile, arg_min(topic, rule_no) AS topic FROM capture_rules GROUP BY profile
),
routed AS (
    SELECT topics.*, keyed.*
    FROM keyed JOIN topics ON keyed.db_name IS NULL OR keyed.table_name IS NULL
    UNION ALL
    SELECT DISTINCT ON (topics.profile, log_offset) topics.*, keyed.*
    FROM keyed
    JOIN capture_rules ON keyed.db_name = capture_rules.db_name
        AND regexp_full_match(keyed.db_name || '.' || keyed.table_name, table_pattern)
    JOIN topics ON topics.profile = capture_rules.profile
),
change_records AS (
    SELECT *, (file_no, pos, row_no, log_offset) AS source_order
    FROM envelopes
    WHERE db_name = 'crm' AND table_name != '' AND op IN ('c', 'u', 'd', 'r') AND has_position
        AND row_id IS NOT NULL
),
row_changes AS (
    SELECT * FROM change_records
    QUALIFY log_offset = min(log_offset) OVER (PARTITION BY table_name, row_id, file_no, pos, row_no)
),
last_changes AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, row_id) AS changes
    FROM row_changes
    QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY source_order DESC) = 1
),
live_rows AS (
    SELECT * FROM last_changes WHERE op != 'd'
),
typed_records AS (
    SELECT 'crm_student' AS own_table, log_offset, op, source, coalesce(after, before).id AS id
    FROM student_changes
    UNION ALL
    SELECT 'crm_follow', log_offset, op, source, coalesce(after, before).id FROM follow_changes
    UNION ALL
    SELECT 'crm_order', log_offset, op, source, coalesce(after, before).id FROM order_changes
),
typed_change_records AS (
    SELECT own_table, log_offset, id,
        try_cast(regexp_extract(source.file, '\.(-?[0-9]+)$', 1) AS BIGINT) AS file_no,
        (file_no, source.pos, source.row) AS place,
        (file_no, source.pos, source.row, log_offset) AS source_order,
        CASE WHEN source.ts_ms > 0 AND source.ts_ms < 253402300800000 THEN source.ts_ms END AS commit_ms
    FROM typed_records
    WHERE source.db = 'crm' AND source.table = own_table AND op IN ('c', 'u', 'd', 'r')
        AND file_no IS NOT NULL AND source.pos IS NOT NULL AND source.row IS NOT NULL
        AND id IS NOT NULL
),
typed_row_changes AS (
    SELECT * FROM typed_change_records
    QUALIFY log_offset = min(log_offset) OVER (PARTITION BY own_table, id, place)
),
student_rows AS (
    SELECT *, coalesce(after, before) AS image
    FROM typed_row_changes JOIN student_changes USING (log_offset) WHERE own_table = 'crm_student'
),
follow_rows AS (
    SELECT *, coalesce(after, before) AS image
    FROM typed_row_changes JOIN follow_changes USING (log_offset) WHERE own_table = 'crm_follow'
),
order_rows AS (
    SELECT *, coalesce(after, before) AS image
    FROM typed_row_changes JOIN order_changes USING (log_offset) WHERE own_table = 'crm_order'
),
opening_rows AS (
    SELECT image.id AS id, image FROM student_snapshot WHERE image.id IS NOT NULL
    QUALIFY read_no = max(read_no) OVER (PARTITION BY image.id)
),
current_students AS (
    SELECT id, image, log_offset FROM student_rows
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_order DESC) = 1 AND op != 'd'
    UNION ALL
    SELECT id, image, NULL FROM opening_rows WHERE id NOT IN (SELECT id FROM student_rows)
)
