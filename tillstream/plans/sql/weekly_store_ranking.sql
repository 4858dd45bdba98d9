WITH ranked AS (
    SELECT *, (rank() OVER (PARTITION BY country, week_start ORDER BY revenue DESC))::INTEGER AS store_rank
    FROM (
        SELECT country, store_id, date_trunc('week', order_day)::DATE AS week_start,
            coalesce(sum(total_amount), 0)::BIGINT AS revenue
        FROM {listed_orders}
        GROUP BY ALL
    )
)
SELECT w.*, earlier.store_rank - w.store_rank AS rank_gain,
    CASE WHEN earlier.revenue > 0 THEN w.revenue / earlier.revenue END AS revenue_ratio
FROM ranked w
LEFT JOIN ranked earlier
    ON earlier.country = w.country AND earlier.store_id = w.store_id AND earlier.week_start = w.week_start - 7
