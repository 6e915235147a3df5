SELECT profile, log_offset, topic, msg_key FROM routed
