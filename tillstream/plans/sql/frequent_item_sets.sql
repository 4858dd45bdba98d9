WITH RECURSIVE held AS (SELECT *, count(DISTINCT order_id) OVER () AS baskets FROM {basket_items}),
found AS (
    SELECT order_id, baskets, [item_id] AS ids, count(*) OVER (PARTITION BY item_id) AS n FROM held
    UNION ALL
    SELECT order_id, held.baskets, list_append(ids, item_id), count(*) OVER (PARTITION BY ids, item_id)
    FROM found JOIN held USING (order_id)
    WHERE n >= 5 AND n * 200 >= held.baskets AND item_id > ids[-1]
)
SELECT DISTINCT array_to_string(ids, ',') AS item_set, len(ids)::INTEGER AS set_size, n AS basket_count,
    n / baskets AS support
FROM found
WHERE n >= 5 AND n * 200 >= baskets
