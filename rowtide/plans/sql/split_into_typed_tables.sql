WITH cells AS (
    SELECT table_name, column_name, data_type, log_offset, texts[column_name] AS text,
        json_type(image->column_name) = 'VARCHAR' AS is_string,
        try_cast(regexp_extract(text, '^-?[0-9]+$') AS BIGINT) AS number,
        length(text) % 4 = 0 AND regexp_full_match(text, '[A-Za-z0-9+/]*={0,2}') AS is_base64
    FROM column_catalog LEFT JOIN row_changes USING (table_name)
),
checked AS (
    SELECT *, text IS NOT NULL AND coalesce(CASE data_type
        WHEN 'integer' THEN regexp_full_match(text, '-?[0-9]{1,20}')
        WHEN 'date' THEN number BETWEEN -719162 AND 2932896
        WHEN 'datetime' THEN number BETWEEN -62135596800000 AND 253402300799999
        WHEN 'decimal' THEN is_string AND is_base64 AND text != ''
        WHEN 'double' THEN regexp_full_match(text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?')
        WHEN 'boolean' THEN text IN ('true', 'false')
        WHEN 'bytes' THEN is_base64
        WHEN 'timestamp' THEN regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z')
            AND year(try_strptime(text[:19], '%Y-%m-%dT%H:%M:%S')) >= 1
        ELSE true
    END, false) AS fits
    FROM cells
)
SELECT table_name, column_name, count(log_offset) AS changes, count(*) FILTER (fits) AS filled,
    count(text) FILTER (NOT fits) AS rejected
FROM checked
GROUP BY table_name, column_name
