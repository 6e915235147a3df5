SELECT log_offset, table_name, row_id,
    coalesce(max(place) OVER (
        PARTITION BY table_name, row_id ORDER BY log_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > place, false) AS stale,
    max(commit_ms) OVER earlier - commit_ms AS behind_ms
FROM (SELECT *, dense_rank() OVER (ORDER BY file_no, pos, row_no) AS place FROM row_changes)
WINDOW earlier AS (ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY max(place) OVER earlier > place
