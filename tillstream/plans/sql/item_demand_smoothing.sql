WITH RECURSIVE daily AS (
    SELECT country, store_id, item_id, order_day, sum(quantity)::BIGINT AS units
    FROM order_items
    JOIN (SELECT DISTINCT order_id, country, store_id, order_day FROM {listed_orders}) USING (order_id)
    WHERE item_id IS NOT NULL AND quantity > 0
    GROUP BY ALL
),
walk AS (
    SELECT country, store_id, item_id, first_day AS order_day,
        coalesce(sum(units) FILTER (daily.order_day = first_day), 0)::DOUBLE AS smoothed, NULL::DOUBLE AS miss,
        sum(units)::BIGINT AS total_units
    FROM (SELECT *, min(order_day) OVER () AS first_day FROM daily) daily
    GROUP BY country, store_id, item_id, first_day
    UNION ALL
    SELECT country, store_id, item_id, order_day, 0.2 * coalesce(units, 0) + 0.8 * smoothed,
        abs(coalesce(units, 0) - smoothed), total_units
    FROM (SELECT * REPLACE (order_day + 1 AS order_day) FROM walk)
    LEFT JOIN daily USING (country, store_id, item_id, order_day)
    WHERE order_day <= (SELECT max(order_day) FROM daily)
)
SELECT country, store_id, item_id, total_units, arg_max(smoothed, order_day) AS next_day_units,
    avg(miss) AS mean_abs_error
FROM walk
GROUP BY ALL
