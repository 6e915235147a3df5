WITH offsets AS (
    SELECT log_offset FROM change_log
    UNION
    SELECT log_offset FROM delivery_receipts WHERE log_offset IS NOT NULL
),
counted AS (
    SELECT log_offset, count(DISTINCT receipt_no) AS deliveries, min(receipt_no) AS first_receipt,
        log_offset IN (SELECT log_offset FROM change_log) AS known,
        log_offset IN (SELECT log_offset FROM routed WHERE profile = 'legacy') AS expected
    FROM offsets LEFT JOIN delivery_receipts USING (log_offset) GROUP BY log_offset
)
SELECT log_offset,
    CASE WHEN NOT known THEN 'unknown' WHEN NOT expected THEN 'unexpected'
         WHEN deliveries = 0 THEN 'lost' ELSE 'repeated' END AS finding,
    deliveries, first_receipt
FROM counted
WHERE deliveries != expected::INTEGER
