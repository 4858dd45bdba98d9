"""Reference DuckDB SQL for each plan, written against views named after the input tables.

The queries favor simplicity over scalability. Tests compare the Spark output against their results.
A SQL file can include a fragment below, or another file, with a `{name}` placeholder. Timestamps are naive UTC.
"""

import re
from importlib.resources import files

# Derive the `decoded` and `payload` columns from `value`.
DECODE_PAYLOAD = """
    CASE WHEN try(json_type(value)) = 'VARCHAR' THEN value ->> '$' ELSE value END AS decoded,
    CASE WHEN try(json_type(decoded)) = 'OBJECT' THEN decoded END AS payload
"""
STRIP_ESCAPES = r"""
    regexp_replace(value, '^"|"$|\\', '', 'g') AS decoded,
    CASE WHEN try(json_type(decoded)) = 'OBJECT' THEN decoded END AS payload
"""

# Extract typed fields from the `payload` column.
ORDER_FIELDS = """
    payload ->> 'OrderID' AS order_id,
    payload ->> 'OrderDate' AS order_date,
    payload ->> 'StoreID' AS store_id,
    payload ->> 'GlobalID' AS global_id,
    payload ->> 'Country' AS country,
    payload ->> 'PaymentMethod' AS payment_method,
    CASE WHEN json_type(payload, '$.TotalAmount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (payload ->> 'TotalAmount')::DOUBLE END AS total_amount
"""
ITEM_FIELDS = """
    payload ->> 'OrderItemID' AS order_item_id,
    payload ->> 'OrderID' AS order_id,
    payload ->> 'ItemID' AS item_id,
    payload ->> 'ItemName' AS item_name,
    CASE WHEN json_type(payload, '$.Quantity') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(payload ->> 'Quantity' AS INTEGER) END AS quantity,
    CASE WHEN json_type(payload, '$.UnitPrice') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(payload ->> 'UnitPrice' AS INTEGER) END AS unit_price,
    CASE WHEN json_type(payload, '$.TotalPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (payload ->> 'TotalPrice')::DOUBLE END AS total_price
"""

# Derive the `order_ts` and `order_day` columns from `order_date`.
ORDER_TIME = """
    CASE WHEN strftime(try_strptime(order_date, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = order_date
        THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS order_ts,
    order_ts::DATE AS order_day
"""

MESSAGES = """(
    SELECT *, {decoding}
    FROM (
        SELECT topic, partition_no, msg_offset, decode(msg_value) AS value,
            octet_length(msg_value) AS value_bytes, make_timestamp(epoch_us(broker_ts)) AS broker_ts
        FROM broker_log
    )
)"""
ORDER_MESSAGES = """(
    SELECT *, {order_time}
    FROM (SELECT *, {order_fields} FROM {messages} WHERE topic = 'orders' AND payload IS NOT NULL)
)"""
ITEM_MESSAGES = "(SELECT *, {item_fields} FROM {messages} WHERE topic = 'orderitems' AND payload IS NOT NULL)"

ARCHIVED_LINES = """(
    SELECT *, make_timestamp(split_part(file_path, '/', 3)::BIGINT * 1000000) AS archived_at, {decoding}
    FROM (
        SELECT file_path, unnest(lines) AS value, generate_subscripts(lines, 1)::INTEGER AS line_no
        FROM (SELECT file_path, string_split(file_text, chr(10)) AS lines FROM archive_files)
    )
)"""

DATED_ORDERS = "(SELECT * FROM (SELECT *, {order_time} FROM store_orders) WHERE order_ts IS NOT NULL)"
LISTED_ORDERS = "(SELECT * FROM {dated_orders} JOIN stores USING (country, store_id))"

STORE_DAYS = """(
    WITH listed AS {listed_orders},
    calendar AS (
        SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS order_day
        FROM listed
    ),
    grid AS (SELECT country, store_id, unnest((SELECT list(order_day) FROM calendar)) AS order_day FROM stores)
    SELECT country, store_id, order_day, count(order_ts) AS order_count,
        coalesce(sum(total_amount), 0)::BIGINT AS revenue
    FROM grid LEFT JOIN listed USING (country, store_id, order_day)
    GROUP BY ALL
)"""

LINES_AT_STORES = """(
    SELECT *
    FROM order_items
    JOIN (SELECT DISTINCT order_id, country, store_id FROM store_orders) USING (order_id)
    JOIN stores USING (country, store_id)
    WHERE item_id IS NOT NULL
)"""
LINES_WITH_DAY = """(
    SELECT *
    FROM order_items
    JOIN (SELECT order_id, min(order_day) AS order_day FROM {dated_orders} GROUP BY ALL) USING (order_id)
    WHERE item_id IS NOT NULL AND unit_price IS NOT NULL
)"""
BASKET_ITEMS = """(
    SELECT DISTINCT order_id, item_id FROM order_items WHERE order_id IS NOT NULL AND item_id IS NOT NULL
)"""

PRICE_LIST = """(
    WITH quoted AS (
        SELECT line_no, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
        FROM menu_file
        WHERE line_no > (SELECT min(line_no) FROM menu_file) AND line_text <> ''
    ),
    plain AS (
        SELECT line_no,
            [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END FOR f IN fields] AS fields
        FROM quoted
    )
    SELECT line_no,
        try_cast(regexp_extract(fields[1], '^[+-]?[0-9]+$') AS INTEGER) AS item_id,
        nullif(fields[2], '') AS item_name,
        try_cast(regexp_extract(fields[3], '^[+-]?[0-9]+$') AS INTEGER) AS price
    FROM plain
)"""
NEXT_MENU = """(
    SELECT item_id::BIGINT AS item_id, item_name, price
    FROM {price_list}
    WHERE item_id IS NOT NULL AND item_name IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no DESC) = 1
)"""


def expand_placeholders(sql: str) -> str:
    """Recursively replace each `{name}` with the matching module constant, falling back to that plan's SQL."""
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: expand_placeholders(
            globals().get(match[1].upper()) or load_plan_sql(match[1])
        ),
        sql,
    )


def list_sql_plans() -> list[str]:
    """Return the sorted names of the plans that have a reference SQL query."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def load_plan_sql(plan: str) -> str:
    return expand_placeholders(
        files(__name__).joinpath(f"{plan}.sql").read_text(encoding="utf-8")
    )
