SELECT *, left(country, 3) || '-' || store_id AS expected_id,
    coalesce(global_id = expected_id, false) AS id_ok,
    (SELECT count(DISTINCT o.country) FROM store_orders o WHERE o.global_id = used.global_id) AS countries_sharing,
    EXISTS (SELECT 1 FROM stores s WHERE s.country = used.country AND s.store_id = used.store_id) AS is_listed
FROM (SELECT country, store_id, global_id, count(*) AS order_count FROM store_orders GROUP BY ALL) used
