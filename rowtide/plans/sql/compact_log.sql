SELECT log_offset, channel, record_key, payload, count(*) OVER same_key - 1 AS superseded
FROM change_log
WHERE channel IS NOT NULL AND record_key IS NOT NULL
WINDOW same_key AS (PARTITION BY channel, record_key)
QUALIFY log_offset = max(log_offset) OVER same_key AND payload IS NOT NULL
UNION ALL
SELECT log_offset, channel, record_key, payload, 0
FROM change_log
WHERE channel IS NULL OR record_key IS NULL
