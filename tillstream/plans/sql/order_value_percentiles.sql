SELECT country, payment_method, n AS order_count, amounts[1] AS min_amount,
    amounts[(25 * n + 99) // 100] AS p25, amounts[(50 * n + 99) // 100] AS p50,
    amounts[(75 * n + 99) // 100] AS p75, amounts[(99 * n + 99) // 100] AS p99,
    amounts[n] AS max_amount, stddev_amount
FROM (
    SELECT country, payment_method, count(*) AS n, list(total_amount ORDER BY total_amount) AS amounts,
        stddev_samp(total_amount) AS stddev_amount
    FROM store_orders
    WHERE total_amount IS NOT NULL
    GROUP BY ALL
)
