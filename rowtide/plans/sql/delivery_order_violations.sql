WITH delivered AS (
    SELECT log_offset, msg_key, min(receipt_no) AS first_receipt,
        arg_min(partition_no, receipt_no) AS partition_no
    FROM keyed JOIN delivery_receipts USING (log_offset) GROUP BY log_offset, msg_key
),
compared AS (
    SELECT *, min(first_receipt) OVER (PARTITION BY msg_key ORDER BY log_offset DESC) AS soonest
    FROM delivered
)
SELECT msg_key, count(*) AS messages, count(DISTINCT partition_no) AS partitions_used,
    count(*) FILTER (soonest < first_receipt) AS overtaken
FROM compared
GROUP BY msg_key
HAVING overtaken > 0 OR partitions_used > 1
