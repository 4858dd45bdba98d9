SELECT {item_fields}
FROM (SELECT {stripping} FROM (SELECT raw_value AS value FROM bronze_item_backlog))
