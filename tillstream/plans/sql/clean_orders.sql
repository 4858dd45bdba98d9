WITH trimmed AS (
    SELECT order_id, order_ts, store_id, total_amount, trim(country, ' ') AS c, trim(payment_method, ' ') AS p
    FROM {dated_orders}
    WHERE order_id IS NOT NULL AND store_id IS NOT NULL AND total_amount IS NOT NULL
),
spelled AS (
    SELECT *,
        coalesce([s FOR s IN ['India', 'USA', 'UK'] IF lower(s) = lower(c) AND strlen(s) = strlen(c)][1], c)
            AS country,
        coalesce(
            [s FOR s IN ['Credit Card', 'Cash', 'Mobile Payment'] IF lower(s) = lower(p) AND strlen(s) = strlen(p)][1],
            nullif(p, '')
        ) AS payment_method
    FROM trimmed
    WHERE c <> ''
)
SELECT DISTINCT order_id, order_ts, store_id, left(country, 3) || '-' || store_id AS global_id, country,
    payment_method, total_amount
FROM spelled
