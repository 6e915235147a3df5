WITH sides AS (
    SELECT log_offset, table_name, 'before' AS side, before AS object FROM envelopes
    UNION ALL
    SELECT log_offset, table_name, 'after', after FROM envelopes
),
declared AS (
    SELECT log_offset, side, column_name, table_name,
        greatest(coalesce(num_scale, 0), 0) AS scale,
        object->>column_name AS text,
        CASE WHEN json_type(object->column_name) = 'VARCHAR' AND length(text) % 4 = 0
                AND regexp_full_match(text, '[A-Za-z0-9+/]+={0,2}')
            THEN from_base64(text)::BIT::VARCHAR END AS bits
    FROM sides JOIN column_catalog USING (table_name)
    WHERE data_type = 'decimal' AND text IS NOT NULL
),
unscaled AS (
    -- Two's complement: start from minus the sign bit, then double and add bit by bit.
    SELECT *, list_reduce(
        string_split(bits, '')::BIGNUM[], lambda total, bit: total + total + bit,
        (-bits[1]::INTEGER)::BIGNUM)::VARCHAR AS number
    FROM declared
),
padded AS (
    SELECT *, repeat('0', scale + 1 - length(ltrim(number, '-'))) || ltrim(number, '-') AS digits
    FROM unscaled
)
SELECT log_offset, side, column_name, table_name,
    CASE WHEN bits[1] = '1' THEN '-' ELSE '' END || left(digits, length(digits) - scale)
        || CASE WHEN scale > 0 THEN '.' || right(digits, scale) ELSE '' END AS plain
FROM padded
