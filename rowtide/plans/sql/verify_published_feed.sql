SELECT (('0x' || sha256(msg_key)[:8])::BIGINT % 16)::INTEGER AS bucket, count(*) AS expected,
    0 AS missing, 0 AS repeated, 0 AS unexpected, 0 AS overtaken
FROM routed WHERE profile = 'legacy'
GROUP BY bucket
