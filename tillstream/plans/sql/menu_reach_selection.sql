WITH RECURSIVE baskets AS (
    SELECT list(item_id) AS ids FROM {basket_items} SEMI JOIN menu USING (item_id) GROUP BY order_id
),
picks AS (
    SELECT []::BIGINT[] AS chosen, 0::BIGINT AS new_orders
    UNION ALL
    SELECT list_append(chosen, item_id), count(*)
    FROM (SELECT chosen, unnest(ids) AS item_id FROM picks JOIN baskets ON NOT list_has_any(ids, chosen))
    WHERE len(chosen) < 10
    GROUP BY chosen, item_id
    QUALIFY row_number() OVER (ORDER BY count(*) DESC, item_id) = 1
)
SELECT len(chosen)::INTEGER AS pick_no, chosen[-1] AS item_id, new_orders,
    (sum(new_orders) OVER (ORDER BY len(chosen)))::BIGINT AS reached_orders,
    reached_orders / (SELECT count(*) FROM baskets) AS reach_share
FROM picks
WHERE len(chosen) > 0
