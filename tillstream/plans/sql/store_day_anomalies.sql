WITH counts AS {store_days},
usual AS (
    SELECT country, store_id, d.order_day, d.order_count, median(earlier.order_count) AS usual_count
    FROM counts d JOIN counts earlier USING (country, store_id)
    WHERE d.order_day - earlier.order_day IN (7, 14, 21, 28)
    GROUP BY ALL
    HAVING count(*) = 4
)
SELECT *, (order_count - usual_count) / sqrt(usual_count + 1) AS score,
    CASE WHEN score > 0 THEN 'spike' ELSE 'drop' END AS direction
FROM usual
WHERE abs(score) >= 3 AND abs(order_count - usual_count) >= usual_count / 2
