SELECT country, global_id, count(*) AS order_count, coalesce(sum(total_amount), 0)::BIGINT AS revenue,
    avg(total_amount) AS mean_order_value
FROM store_orders
GROUP BY ALL
