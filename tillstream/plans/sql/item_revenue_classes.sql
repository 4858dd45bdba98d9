WITH running AS (
    SELECT *, sum(revenue) OVER (PARTITION BY country, store_id) AS whole,
        sum(revenue) OVER (PARTITION BY country, store_id ORDER BY revenue DESC, item_id) AS so_far
    FROM (SELECT country, store_id, item_id, sum(total_price)::BIGINT AS revenue FROM {lines_at_stores} GROUP BY ALL)
    WHERE revenue > 0
)
SELECT country, store_id, item_id, revenue, so_far / whole AS cumulative_share,
    CASE
        WHEN so_far - revenue < 0.80 * whole THEN 'A'
        WHEN so_far - revenue < 0.95 * whole THEN 'B'
        ELSE 'C'
    END AS revenue_class
FROM running
