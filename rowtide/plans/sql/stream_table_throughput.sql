SELECT date_trunc('hour', coalesce(epoch_ms(commit_ms), captured_at AT TIME ZONE 'UTC')) AS hour_start,
    coalesce(nullif(table_name, ''), 'unknown_table') AS table_name, coalesce(op, 'unknown') AS op,
    count(*) AS messages, sum(size_bytes)::BIGINT AS payload_bytes
FROM envelopes
GROUP BY 1, 2, 3
