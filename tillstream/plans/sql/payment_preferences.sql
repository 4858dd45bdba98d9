SELECT country, payment_method, count(*) AS order_count,
    count(*) / sum(count(*)) OVER (PARTITION BY country) AS order_share
FROM store_orders
GROUP BY country, payment_method
