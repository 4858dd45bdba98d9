WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS with_item, count(DISTINCT order_id) OVER () AS baskets
    FROM {basket_items}
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS pair_baskets, count(*) / a.baskets AS support,
    count(*) / a.with_item AS confidence_ab, count(*) / b.with_item AS confidence_ba,
    support / ((a.with_item / a.baskets) * (b.with_item / a.baskets)) AS lift
FROM held a JOIN held b USING (order_id)
WHERE a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.with_item, b.with_item, a.baskets
