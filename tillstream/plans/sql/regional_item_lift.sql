SELECT *, units / sum(units) OVER (PARTITION BY country, sales_region) AS region_share,
    sum(units) OVER (PARTITION BY item_id) / sum(units) OVER () AS chain_share,
    region_share / chain_share AS lift
FROM (
    SELECT country, sales_region, item_id, sum(quantity)::BIGINT AS units
    FROM {lines_at_stores}
    WHERE quantity > 0
    GROUP BY ALL
)
