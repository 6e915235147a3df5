SELECT coalesce(nullif(table_name, ''), 'unknown_table') AS table_name, key_kind,
    count(*) AS messages, count(DISTINCT msg_key) AS distinct_keys,
    count(*) FILTER (key_kind IN ('rule', 'default') AND texts[field] IS NULL) AS without_field,
    min(log_offset) AS first_offset
FROM keyed
GROUP BY 1, 2
