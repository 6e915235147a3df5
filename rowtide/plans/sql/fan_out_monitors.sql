SELECT sink, captured_day AS day, count(*) AS records,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset,
    CASE WHEN sink != 'raw' THEN count(DISTINCT msg_key) END AS distinct_keys
FROM (SELECT unnest(['raw', 'main', 'debug']) AS sink, captured_day, log_offset, msg_key FROM keyed)
GROUP BY sink, captured_day
