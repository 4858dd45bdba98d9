WITH charged AS (
    SELECT item_id, order_day, unit_price, count(*) AS n, sum(quantity) AS units
    FROM {lines_with_day}
    WHERE quantity > 0 AND unit_price > 0
    GROUP BY ALL
),
daily AS (
    SELECT item_id, ln(first(unit_price ORDER BY n DESC, unit_price)) AS x,
        ln(sum(units) / sum(sum(units)) OVER (PARTITION BY order_day)) AS y
    FROM charged
    GROUP BY item_id, order_day
)
SELECT item_id, count(*) AS sales_days, count(DISTINCT x) AS price_levels,
    CASE WHEN price_levels > 1 THEN regr_slope(y, x) END AS elasticity,
    CASE WHEN price_levels > 1 THEN regr_intercept(y, x) END AS intercept
FROM daily
GROUP BY item_id
