WITH deciding AS (
    SELECT id, op, image FROM student_rows WHERE commit_ms < epoch_ms(TIMESTAMP '2025-03-24')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_order DESC) = 1
),
expected AS (
    SELECT id, to_json(image) AS wanted FROM deciding WHERE op != 'd'
    UNION ALL
    SELECT id, to_json(image) FROM opening_rows WHERE id NOT IN (SELECT id FROM deciding)
),
replica AS (
    SELECT image.id AS id, to_json(arg_max(image, load_no)) AS held, count(*) AS copies
    FROM student_replica WHERE image.id IS NOT NULL GROUP BY 1
),
compared AS (
    SELECT *, list_sort(list_filter(
        json_keys(wanted), lambda name: (wanted->>name) IS DISTINCT FROM (held->>name))) AS names
    FROM expected FULL JOIN replica USING (id)
)
SELECT id,
    CASE WHEN held IS NULL THEN 'missing' WHEN wanted IS NULL THEN 'extra'
         WHEN len(names) > 0 THEN 'different' WHEN compared.copies > 1 THEN 'doubled' END AS finding,
    CASE WHEN finding = 'different' THEN array_to_string(names, ',') END AS differing,
    coalesce(compared.copies, 0) AS copies
FROM compared
WHERE finding IS NOT NULL
