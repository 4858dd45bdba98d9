SELECT *,
    avg(revenue) OVER (by_day RANGE INTERVAL 6 DAY PRECEDING) AS revenue_7d_mean,
    revenue - lag(revenue, 7) OVER by_day AS week_change,
    (sum(revenue) OVER (PARTITION BY country, store_id, date_trunc('month', order_day) ORDER BY order_day))::BIGINT
        AS month_to_date
FROM {store_days}
WINDOW by_day AS (PARTITION BY country, store_id ORDER BY order_day)
