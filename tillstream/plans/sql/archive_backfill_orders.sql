SELECT * EXCLUDE (archived_at, line_no)
FROM (SELECT {order_fields}, file_path, archived_at, line_no FROM {archived_lines})
ANTI JOIN store_orders USING (order_id)
WHERE starts_with(file_path, '/orders/') AND order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY archived_at, file_path, line_no) = 1
