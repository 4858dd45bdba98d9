WITH added AS (
    SELECT country, order_day, total_amount, true AS is_new
    FROM {order_messages} ANTI JOIN store_orders USING (order_id)
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY broker_ts DESC, partition_no DESC, msg_offset DESC) = 1
)
SELECT country, order_day, count(*) AS order_count, coalesce(sum(total_amount), 0) AS revenue,
    count(*) FILTER (is_new) AS added_orders,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS merge_action
FROM (SELECT * FROM added UNION ALL SELECT country, order_day, total_amount, false FROM {dated_orders})
WHERE order_day IS NOT NULL
GROUP BY ALL
