SELECT log_offset, msg_key, payload
FROM keyed
WHERE ('0x' || sha256('tap:' || msg_key)[:8])::BIGINT % 100 < 5
