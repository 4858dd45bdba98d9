WITH store AS (
    SELECT country, sales_region, store_id, 1::BIGINT AS store_count, count(o.country) AS order_count,
        coalesce(sum(total_amount), 0)::BIGINT AS revenue
    FROM stores LEFT JOIN store_orders o USING (country, store_id)
    GROUP BY ALL
),
region AS (SELECT country, sales_region, sum(COLUMNS('_count|revenue'))::BIGINT FROM store GROUP BY ALL),
nation AS (SELECT country, sum(COLUMNS('_count|revenue'))::BIGINT FROM store GROUP BY ALL),
everything AS (SELECT coalesce(sum(COLUMNS('_count|revenue')), 0)::BIGINT FROM store)
SELECT 'store' AS rollup_level, s.*, s.revenue / nullif(r.revenue, 0) AS parent_share
FROM store s JOIN region r ON s.country = r.country AND s.sales_region IS NOT DISTINCT FROM r.sales_region
UNION ALL BY NAME
SELECT 'region' AS rollup_level, r.*, r.revenue / nullif(n.revenue, 0) AS parent_share
FROM region r JOIN nation n USING (country)
UNION ALL BY NAME
SELECT 'country' AS rollup_level, *, revenue / (SELECT nullif(revenue, 0) FROM everything) AS parent_share
FROM nation
UNION ALL BY NAME
SELECT 'chain' AS rollup_level, * FROM everything
