SELECT order_id,
    strftime(make_timestamp(epoch_us(rung_at)) + to_minutes(lead_minutes), '%Y-%m-%d %H:%M:%S') AS order_date,
    store_id, left(country, 3) || '-' || store_id AS global_id, country, payment_method,
    CASE WHEN count(total_price) = count(*) THEN sum(total_price)::BIGINT END AS total_amount,
    count(*) AS line_count,
    count(*) - count(total_price) AS unpriced_lines
FROM (SELECT *, quantity::BIGINT * price AS total_price FROM till_lines LEFT JOIN menu USING (item_id))
WHERE order_id IS NOT NULL
GROUP BY order_id, country, store_id, payment_method, rung_at, lead_minutes
