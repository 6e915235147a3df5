SELECT coalesce(image.status, 'unknown') AS status, count(*) AS live_orders,
    coalesce(sum(image.amount), 0)::DECIMAL(28, 2) AS total_amount
FROM (
    SELECT * FROM order_rows QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_order DESC) = 1
)
WHERE op != 'd'
GROUP BY 1
