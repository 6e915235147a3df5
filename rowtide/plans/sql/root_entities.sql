WITH RECURSIVE owner_columns AS (
    SELECT table_name, min(column_name) AS owner_column, arg_min(parent_table, column_name) AS owner_table
    FROM column_catalog WHERE parent_table IS NOT NULL GROUP BY table_name
),
pointers AS (
    SELECT [table_name, row_id] AS node,
        CASE WHEN texts[owner_column] IS NOT NULL THEN [owner_table, texts[owner_column]] END AS target
    FROM live_rows LEFT JOIN owner_columns USING (table_name)
),
walks AS (
    SELECT [node] AS path FROM pointers
    UNION ALL
    SELECT list_append(path, target) FROM walks JOIN pointers ON node = path[-1]
    WHERE target IS NOT NULL AND NOT list_contains(path, target)
),
ended AS (
    SELECT path, node IS NOT NULL AS root_live
    FROM walks LEFT JOIN pointers ON node = path[-1] WHERE target IS NULL
)
SELECT node[1] AS table_name, node[2] AS row_id, path[-1][1] AS root_table, path[-1][2] AS root_id,
    root_live, (len(path) - 1)::INTEGER AS hops
FROM pointers LEFT JOIN ended ON node = path[1]
