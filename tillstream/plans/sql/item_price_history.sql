WITH daily AS (
    SELECT item_id, order_day, first(unit_price ORDER BY n DESC, unit_price) AS unit_price
    FROM (SELECT item_id, order_day, unit_price, count(*) AS n FROM {lines_with_day} GROUP BY ALL)
    GROUP BY ALL
),
changes AS (
    SELECT * FROM daily
    QUALIFY unit_price IS DISTINCT FROM lag(unit_price) OVER (PARTITION BY item_id ORDER BY order_day)
),
periods AS (
    SELECT item_id, order_day AS valid_from,
        lead(order_day) OVER (PARTITION BY item_id ORDER BY order_day) AS valid_to, unit_price
    FROM changes
)
SELECT periods.*, count(*) AS sales_days
FROM periods JOIN daily USING (item_id)
WHERE order_day >= valid_from AND (valid_to IS NULL OR order_day < valid_to)
GROUP BY ALL
