SELECT s.log_offset, s.id AS student_id, s.commit_ms AS created_ms, count(f.id) AS follows,
    min(f.commit_ms) - s.commit_ms AS first_delay_ms
FROM student_rows AS s
LEFT JOIN follow_rows AS f ON f.op = 'c' AND f.image.student_id = s.id
    AND f.commit_ms BETWEEN s.commit_ms AND s.commit_ms + 86400000
WHERE s.op = 'c' AND s.commit_ms IS NOT NULL
GROUP BY s.log_offset, s.id, s.commit_ms
