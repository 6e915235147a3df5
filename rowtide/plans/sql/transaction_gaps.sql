SELECT server, number + 1 AS first_missing, following - 1 AS last_missing,
    following - number - 1 AS missing
FROM (
    SELECT split_part(gtid, ':', 1) AS server, split_part(gtid, ':', 2)::BIGINT AS number,
        lead(number) OVER (PARTITION BY server ORDER BY number) AS following
    FROM members WHERE regexp_full_match(gtid, '[^:]+:[0-9]{1,18}')
)
WHERE following > number + 1
