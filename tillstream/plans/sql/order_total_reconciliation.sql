WITH o AS (
    SELECT order_id, count(*) AS versions, CASE WHEN count(*) = 1 THEN min(total_amount) END AS total_amount
    FROM (SELECT DISTINCT * FROM store_orders WHERE order_id IS NOT NULL)
    GROUP BY order_id
),
i AS (
    SELECT order_id, count(*) AS lines, count(total_price) AS priced, sum(total_price)::BIGINT AS lines_total
    FROM (SELECT DISTINCT * FROM order_items WHERE order_id IS NOT NULL)
    GROUP BY order_id
)
SELECT order_id, coalesce(versions, 0) AS order_versions, coalesce(lines, 0) AS line_count, total_amount,
    lines_total, total_amount - lines_total AS difference,
    CASE
        WHEN versions IS NULL THEN 'no_order'
        WHEN lines IS NULL THEN 'no_items'
        WHEN versions > 1 THEN 'conflict'
        WHEN total_amount IS NULL OR priced < lines THEN 'unknown'
        WHEN difference <> 0 THEN 'mismatch'
        ELSE 'ok'
    END AS status
FROM o FULL JOIN i USING (order_id)
