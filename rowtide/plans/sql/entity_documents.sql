WITH sections AS (
    SELECT entity_key, table_name, count(*) AS row_count, max(source_order) AS newest,
        list(image::VARCHAR ORDER BY source_order DESC)[:20] AS shown
    FROM live_rows
    GROUP BY entity_key, table_name
)
SELECT entity_key, sum(row_count)::BIGINT AS live_rows,
    string_agg(table_name || '=' || row_count, ',' ORDER BY table_name) AS row_counts,
    max(newest)[4] AS newest_offset, sum(len(shown))::BIGINT AS shown_rows,
    '{' || string_agg(
        to_json(table_name)::VARCHAR || ':[' || array_to_string(shown, ',') || ']', ','
        ORDER BY table_name) || '}' AS document
FROM sections
GROUP BY entity_key
