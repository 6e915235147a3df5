SELECT msg_key, (row_number() OVER (ORDER BY count(*) DESC, msg_key))::INTEGER AS place,
    count(*) AS messages, sum(size_bytes)::BIGINT AS payload_bytes,
    count(*) / (SELECT count(*) FROM change_log) AS share
FROM keyed
GROUP BY msg_key
QUALIFY place <= 100
