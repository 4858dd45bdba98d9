"""Message and table schemas, defined as Spark DDL strings."""

from dataclasses import dataclass
from typing import NamedTuple

COUNTRIES = ("India", "USA", "UK")
PAYMENT_METHODS = ("Credit Card", "Cash", "Mobile Payment")

MESSAGE_SCHEMA = (
    "topic string, partition_no bigint, msg_offset bigint, msg_key binary, msg_value binary, "
    "broker_ts timestamp, ts_type int"
)
OFFSETS_SCHEMA = "topic string, partition_no bigint, next_offset bigint"
BRONZE_SCHEMA = "value string, producer_timestamp timestamp"
MENU_SCHEMA = "item_id bigint, item_name string, price int"
STORES_SCHEMA = (
    "store_key bigint, country string, store_id bigint, store_name string, sales_region string, "
    "time_zone string, opened_on date"
)
TILL_LINES_SCHEMA = (
    "order_item_id string, order_id string, country string, store_id bigint, payment_method string, "
    "rung_at timestamp, lead_minutes int, item_id bigint, quantity int"
)

# Key columns that identify a store, a topic partition and a message.
STORE_KEY_COLUMNS = ["country", "store_id"]
TOPIC_PARTITION_COLUMNS = ["topic", "partition_no"]
POSITION_COLUMNS = [*TOPIC_PARTITION_COLUMNS, "msg_offset"]

# Sort keys that put a topic's messages in send order.
SEND_ORDER_COLUMNS = ["broker_ts", "partition_no", "msg_offset"]
SEND_ORDER_SCHEMA = "broker_ts timestamp, partition_no bigint, msg_offset bigint"


class Field(NamedTuple):
    """A payload field's JSON key, column name, source (till) type and silver type."""

    key: str
    column: str
    sent_type: str
    silver_type: str


@dataclass(frozen=True)
class Feed:
    """A topic and its record schema."""

    topic: str
    fields: tuple[Field, ...]

    @property
    def keys(self) -> list[str]:
        return [field.key for field in self.fields]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def typed_schema(self) -> str:
        """DDL schema for parsed messages, using column names and silver types."""
        return ", ".join(f"{field.column} {field.silver_type}" for field in self.fields)

    @property
    def sent_schema(self) -> str:
        """DDL schema using JSON keys and the types sent by the tills."""
        return ", ".join(f"{field.key} {field.sent_type}" for field in self.fields)

    @property
    def silver_schema(self) -> str:
        """DDL schema using JSON keys and the types of the silver and warehouse tables."""
        return ", ".join(f"{field.key} {field.silver_type}" for field in self.fields)

    def only(self, *columns: str) -> "Feed":
        """Return this feed projected to `columns`, so the JSON parser skips the other fields."""
        fields_by_column = {field.column: field for field in self.fields}
        return Feed(self.topic, tuple(fields_by_column[column] for column in columns))


ORDERS = Feed(
    "orders",
    (
        Field("OrderID", "order_id", "string", "string"),
        Field("OrderDate", "order_date", "string", "string"),
        Field("StoreID", "store_id", "bigint", "string"),
        Field("GlobalID", "global_id", "string", "string"),
        Field("Country", "country", "string", "string"),
        Field("PaymentMethod", "payment_method", "string", "string"),
        Field("TotalAmount", "total_amount", "bigint", "double"),
    ),
)
ITEMS = Feed(
    "orderitems",
    (
        Field("OrderItemID", "order_item_id", "string", "string"),
        Field("OrderID", "order_id", "string", "string"),
        Field("ItemID", "item_id", "bigint", "string"),
        Field("ItemName", "item_name", "string", "string"),
        Field("Quantity", "quantity", "int", "int"),
        Field("UnitPrice", "unit_price", "int", "int"),
        Field("TotalPrice", "total_price", "bigint", "double"),
    ),
)
FEEDS = (ORDERS, ITEMS)
TOPICS = tuple(feed.topic for feed in FEEDS)

# Fields added in the producers' next schema version, keyed by topic.
NEWER_FIELDS = {
    ORDERS.topic: (
        Field("CustomerID", "customer_id", "string", "string"),
        Field("CustomerName", "customer_name", "string", "string"),
        Field("Status", "status", "string", "string"),
    ),
    ITEMS.topic: (
        Field("SpecialInstructions", "special_instructions", "string", "string"),
        Field("DiscountApplied", "discount_applied", "double", "double"),
    ),
}

PAYMENTS = Feed(
    "payments",
    (
        Field("OrderID", "order_id", "string", "string"),
        Field("Settled", "settled", "boolean", "boolean"),
        Field("Tender", "tender", "struct<Amount: double>", "struct<Amount: double>"),
    ),
)
# Dead-letter queue for orders that could not be delivered to their target topic.
DEAD_LETTER_TOPIC = "orders_dlq"
# Placeholder order ID that a till assigns to items while offline.
OFFLINE_ORDER_ID = "00000000-0000-4000-8000-000000000000"

STORED_ORDERS_SCHEMA = (
    "order_id string, order_date string, store_id bigint, global_id string, country string, "
    "payment_method string, total_amount bigint"
)
STORED_ITEMS_SCHEMA = (
    "order_item_id string, order_id string, item_id bigint, item_name string, quantity int, "
    "unit_price int, total_price int"
)
