SELECT captured_day AS day, coalesce(nullif(table_name, ''), 'unknown_table') AS table_name,
    count(*) AS messages, count(DISTINCT msg_key) AS distinct_keys,
    sum(size_bytes)::BIGINT AS payload_bytes,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM routed
WHERE profile = 'main'
GROUP BY 1, 2
