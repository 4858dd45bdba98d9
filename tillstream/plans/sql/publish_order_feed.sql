WITH lines AS (
    SELECT *, quantity::BIGINT * price AS total_price
    FROM till_lines JOIN menu USING (item_id)
    WHERE order_id IS NOT NULL AND quantity IS NOT NULL
)
SELECT 'orders' AS topic, order_id,
    strftime(make_timestamp(epoch_us(rung_at)) + to_minutes(lead_minutes), '%Y-%m-%d %H:%M:%S') AS order_date,
    store_id, left(country, 3) || '-' || store_id AS global_id, country, payment_method,
    sum(total_price)::BIGINT AS total_amount
FROM lines
GROUP BY order_id, country, store_id, payment_method, rung_at, lead_minutes
UNION ALL BY NAME
SELECT 'orderitems' AS topic, order_item_id, order_id, item_id, item_name, quantity, price AS unit_price,
    total_price
FROM lines
