WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([before_key, entity_key]) AS a, unnest([entity_key, before_key]) AS b
    FROM row_changes
    WHERE op = 'u' AND after IS NOT NULL AND before_texts[field] != texts[field]
),
reached AS (
    -- The lowest key of a group has no lower neighbour, so only such keys need to spread.
    SELECT a AS origin, a AS entity_key FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT origin, b FROM reached JOIN links ON a = entity_key WHERE b > origin
)
SELECT entity_key, group_key, count(*) OVER (PARTITION BY group_key) AS group_size
FROM (SELECT entity_key, min(origin) AS group_key FROM reached GROUP BY entity_key)
