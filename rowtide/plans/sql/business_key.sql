SELECT log_offset, msg_key, key_kind, payload FROM keyed
