SELECT log_offset, msg_key, (('0x' || sha256(msg_key)[:8])::BIGINT % 16)::INTEGER AS bucket,
    row_number() OVER (PARTITION BY msg_key ORDER BY log_offset) AS key_seq
FROM keyed
