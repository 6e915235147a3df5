WITH RECURSIVE pointers AS (
    SELECT id, image.merged_into AS target FROM current_students
),
walks AS (
    SELECT [id] AS path FROM pointers WHERE target IS NOT NULL
    UNION ALL
    SELECT list_append(path, target) FROM walks JOIN pointers ON id = path[-1]
    WHERE target IS NOT NULL AND NOT list_contains(path, target)
),
ended AS (
    SELECT path, CASE WHEN id IS NULL THEN 'dangling' ELSE 'resolved' END AS outcome
    FROM walks LEFT JOIN pointers ON id = path[-1] WHERE target IS NULL
)
SELECT id, coalesce(outcome, 'loop') AS outcome, path[-1] AS final_id, (len(path) - 1)::INTEGER AS hops
FROM pointers LEFT JOIN ended ON id = path[1]
WHERE target IS NOT NULL
