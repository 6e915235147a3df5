WITH cells AS (
    SELECT DISTINCT table_name, unnest(map_keys(texts)) AS column_name, unnest(map_values(texts)) AS text
    FROM row_changes
),
candidates AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_name) AS distinct_values
    FROM cells WHERE column_name != 'id' AND text IS NOT NULL
)
SELECT candidates.table_name, candidates.column_name, ids.table_name AS parent_table, distinct_values,
    count(*) AS matched, count(*) / distinct_values AS containment
FROM candidates JOIN cells AS ids ON ids.column_name = 'id' AND ids.text = candidates.text
GROUP BY 1, 2, 3, 4
HAVING matched >= 3 AND containment >= 0.5
