WITH hourly AS (
    SELECT country, sales_region, isodow(clock)::INTEGER AS local_weekday, hour(clock)::INTEGER AS local_hour,
        count(*) AS order_count, coalesce(sum(total_amount), 0)::BIGINT AS revenue
    FROM (SELECT *, timezone(time_zone, timezone('UTC', order_ts)) AS clock FROM {listed_orders})
    WHERE time_zone IS NOT NULL
    GROUP BY ALL
)
SELECT *, order_count / sum(order_count) OVER (PARTITION BY country, sales_region) AS region_share,
    row_number() OVER (PARTITION BY country, sales_region, local_weekday ORDER BY order_count DESC, local_hour) = 1
        AS is_peak
FROM hourly
