SELECT log_offset, topic, (('0x' || sha256(msg_key)[:8])::BIGINT % 16)::INTEGER AS bucket, msg_key,
    coalesce(payload, 'null') AS value
FROM routed
WHERE profile = 'legacy'
