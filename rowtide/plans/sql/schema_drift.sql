WITH cells AS (
    SELECT log_offset, table_name, unnest(json_keys(image)) AS column_name,
        unnest(json_type(image, '$.*')) AS type
    FROM row_changes
),
seen AS (
    SELECT table_name, column_name, count(*) AS occurrences,
        array_to_string(list_sort(list(DISTINCT CASE
            WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(type)
            ELSE 'number' END)), ',') AS json_types,
        min(log_offset) AS first_offset, max(log_offset) AS last_offset
    FROM cells WHERE type != 'NULL' GROUP BY table_name, column_name
)
SELECT table_name, column_name,
    CASE WHEN data_type IS NULL THEN 'undeclared' WHEN seen.occurrences IS NULL THEN 'unseen'
         ELSE 'declared' END AS status,
    coalesce(seen.occurrences, 0) AS occurrences, json_types, first_offset, last_offset
FROM seen FULL JOIN column_catalog USING (table_name, column_name)
