SELECT *, (row_number() OVER (PARTITION BY window_start ORDER BY units DESC, item_id))::INTEGER AS item_rank
FROM (
    SELECT date_trunc('hour', broker_ts) AS window_start, item_id, sum(quantity)::BIGINT AS units,
        coalesce(sum(total_price), 0) AS revenue
    FROM {item_messages}
    WHERE item_id IS NOT NULL AND quantity > 0
    GROUP BY ALL
)
QUALIFY item_rank <= 5
