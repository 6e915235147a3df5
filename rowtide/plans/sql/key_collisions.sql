WITH findings AS (
    SELECT entity_key,
        unnest([
            CASE WHEN bool_or(texts[field] IS NULL) THEN 'missing_field' END,
            CASE WHEN count(DISTINCT has_rule) = 2 THEN 'rule_and_default' END,
            CASE WHEN count(DISTINCT row_id)
                FILTER (table_name = 'crm_order' AND texts['trade_no'] IS NOT NULL) > 1
                THEN 'shared_trade_no' END
        ]) AS finding,
        count(*) AS changes, count(DISTINCT (table_name, row_id)) AS source_rows,
        count(DISTINCT table_name) AS source_tables
    FROM row_changes GROUP BY entity_key
)
SELECT * FROM findings WHERE finding IS NOT NULL
