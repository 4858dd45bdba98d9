"""Synthetic test data, including deliberately corrupted messages. Contains no real data."""

import json
import random
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillstream import schemas
from tillstream.schemas import ITEMS, ORDERS
from tillstream.sources.dataset import TABLE_SCHEMAS

START = datetime(2024, 4, 27, 12, tzinfo=UTC)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(schema: str, rows) -> pa.Table:
    fields = dict(field.split() for field in schema.split(", "))
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in fields.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def write_dataset(data_dir: Path, **tables) -> str:
    """Write each input table to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def to_naive_utc(timestamp: datetime) -> datetime:
    """Drop the time zone from a UTC timestamp to match the output of `sorted_rows`."""
    return timestamp.replace(tzinfo=None)


def order(order_id: str | None = "o1", **overrides) -> tuple:
    values = (order_id, "2024-04-27 12:05:00", 7, "UK-7", "UK", "Cash", 100)
    return tuple((dict(zip(ORDERS.columns, values)) | overrides).values())


def item(
    order_item_id: str | None = "i1", order_id: str | None = "o1", **overrides
) -> tuple:
    values = (order_item_id, order_id, 1, "Soup", 2, 50, 100)
    return tuple((dict(zip(ITEMS.columns, values)) | overrides).values())


def encode_record(feed: schemas.Feed, record: tuple, **extra_fields) -> str:
    return json.dumps(json.dumps(dict(zip(feed.keys, record)) | extra_fields))


def message(
    topic: str,
    offset: int,
    text: str | None,
    sent_at: datetime = START,
    partition: int = 0,
) -> tuple:
    return (
        topic,
        partition,
        offset,
        None,
        None if text is None else text.encode(),
        sent_at,
        0,
    )


def order_message(
    offset: int, record: tuple, sent_at: datetime = START, partition: int = 0
) -> tuple:
    return message(
        ORDERS.topic, offset, encode_record(ORDERS, record), sent_at, partition
    )


def item_message(
    offset: int, record: tuple, sent_at: datetime = START, partition: int = 0
) -> tuple:
    return message(
        ITEMS.topic, offset, encode_record(ITEMS, record), sent_at, partition
    )


def append_messages(log_path: str, messages) -> None:
    """Append messages to a file-based log as a new Parquet file."""
    log_dir = Path(log_path)
    log_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(schemas.MESSAGE_SCHEMA, messages),
        log_dir / f"{len(list(log_dir.iterdir())):03}.parquet",
    )


NAMES = [
    "Soup",
    "soup ",
    "Crêpe",
    'The "Big" One',
    "Half\\Half",
    "two\nlines",
    "🌶",
    "ｚ",
    "",
    "a,b",
]
MENU = [
    (item_id, name or "Tea", 45 + 4 * item_id)
    for item_id, name in zip([1, 2, 3, 4, 5, 7, 9, 10], NAMES)
]
STORES = [
    (11, "USA", 17, "Quay", "West", "America/Los_Angeles", date(2020, 1, 1)),
    (12, "USA", 2, None, None, "America/New_York", None),
    (13, "India", 2, "Bazār ", "South", "Asia/Kolkata", date(2021, 5, 6)),
    (14, "UK", 2, "", "South", "Europe/London", date(2019, 3, 4)),
    (15, "UK", 3, "Cross", "South", None, date(2018, 7, 8)),
    (16, "UK", 40, "Never opened", "North", "Europe/London", None),
]
PRICE_LIST = [
    "\N{BYTE ORDER MARK}Id,Item,Price",
    "001,Soup,49",
    "002,Broth,53",
    '003,"Say ""when"", please",60',
    "",
    "004,Back\\slash,+61",
    "005,Half,61.5",
    "006,,50",
    "007,Short",
    "x,No id,50",
    "011, Padded ,-5,extra",
    "012,Spaced, 50",
    "99999999999,Huge id,50",
    "002,Stock,54",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    '""',
    "null",
    "12",
    "plain words",
    '"heartbeat"',
    '"two\\nlines"',
    "[1, 2]",
    '"[]"',
    "{}",
    '"{}"',
    '[{"OrderID": "o1"}]',
    '{"OrderID": "o1"} tail',
    '{"OrderID": "o1"}}',
    "{'OrderID': 'o1'}",
    '{"OrderID": "o1"},{"OrderID": "o2"}',
    '"a", "b"',
    '"',
    '{"OrderID":\r\n"o1"}',
]
INVALID_DATES = [
    "",
    "2024-02-30 10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01 10:00:60",
    "2024-03-01T10:00:00",
    "2024-3-1 10:00:00",
    "2024-03-01",
    " 2024-03-01 10:00:00",
    "2024-03-01 10:00:00\n",
    "2024-03-01 10:00:00.5",
]
INVALID_VALUES = [
    "50",
    "NaN",
    "",
    50.0,
    50.5,
    3_000_000_000,
    True,
    [1, 2],
    {"a": 1},
    None,
]


class EdgeCaseData:
    """Generate tables with low-cardinality columns so that duplicates, ties and boundary values are common.

    The data is skewed: one order ID, one store and one partition each account for about a third of the rows.
    """

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *values, null_share: float = 0.04):
        return None if self.random.random() < null_share else self.random.choice(values)

    def order_id(self, among: int = 250) -> str | None:
        return self.pick(
            "hot", *(f"o{self.random.randrange(among):x}" for _ in range(2))
        )

    def order(self, among: int = 200) -> tuple:
        # The dates include DST transitions; the times cluster around midnight and minute boundaries.
        day = datetime(2024, 2, 25) + timedelta(
            days=self.pick(0, 7, 14, 14, 15, 21, 35, 35, 45, 62, null_share=0)
        )
        seconds = self.pick(
            -900,
            -61,
            -1,
            0,
            59,
            60,
            120,
            181,
            899,
            900,
            9000,
            36000,
            43200,
            null_share=0,
        )
        valid_date = f"{day + timedelta(seconds=seconds)}"
        return (
            self.order_id(among),
            self.pick(*[valid_date] * 9, self.pick(*INVALID_DATES)),
            self.pick(17, 17, 17, 2, 3),
            self.pick("USA-17", "USA-17", "Ind-2", "UK-2", ""),
            self.pick(
                *["USA"] * 10,
                "India",
                "UK",
                "UK",
                "Indonesia",
                " usa",
                "UK",
                "  ",
                "Türkiye",
            ),
            self.pick(
                *["Cash"] * 4, "Credit Card", "Mobile Payment", "CASH ", "", "ｚ", "🌶"
            ),
            self.pick(100, 100, 100, 200, 0, -100, 70_000, 5_000_000_000),
        )

    def item(self) -> tuple:
        return (
            self.pick(f"i{self.random.randrange(500)}"),
            self.order_id(),
            self.pick(1, 1, 2, 2, 3, 4, 9, 10, 900),
            self.pick(*NAMES),
            self.pick(1, 1, 2, 2, 3, 0, -1, 2_000_000_000),
            self.pick(49, 50, 50, 53, 100, 0),
            self.pick(50, 100, 100, 0, -50),
        )

    def till_line(self) -> tuple:
        return (
            f"i{self.random.randrange(500)}",
            self.order_id(among=8),
            self.pick("USA", "USA", "🌶K"),
            self.pick(17),
            self.pick("Cash"),
            self.pick(
                datetime(2024, 3, 10, 2, 28, 59, 999_999, UTC),
                datetime(2024, 2, 29, 23, 58, tzinfo=UTC),
            ),
            self.pick(2, 10),
            self.pick(1, 2, 3, 4, 5, 7, 9, 900),
            self.pick(1, 3, 0, -2, 2_000_000_000),
        )

    def payload(self, feed: schemas.Feed) -> str:
        record = dict(
            zip(feed.keys, self.order(among=300) if feed is ORDERS else self.item())
        )
        key = self.random.choice(feed.keys)
        corruption_type = self.random.randrange(12)
        if corruption_type == 0:
            record[key] = self.random.choice(INVALID_VALUES)
        elif corruption_type == 1:
            record[key.lower()] = record.pop(key)
        elif corruption_type == 2:
            record["Note é"] = self.random.choice(INVALID_VALUES + NAMES)
        return json.dumps(record, ensure_ascii=self.random.random() < 0.8)

    def text(self, feed: schemas.Feed) -> str | None:
        encoded = self.payload(feed)
        double_encoded = json.dumps(encoded)
        truncated = self.random.choice(
            [
                double_encoded[: self.random.randrange(len(double_encoded))],
                json.dumps(encoded[:-1]),
            ]
        )
        edge_cases = [
            encoded,
            f" {double_encoded} ",
            json.dumps(double_encoded),
            truncated,
            *self.random.sample(MALFORMED_PAYLOADS, 2),
        ]
        return self.random.choice([double_encoded] * 18 + edge_cases)

    def with_repeats(self, row_factory, count: int) -> list:
        rows = [row_factory() for _ in range(count)]
        return rows + self.random.choices(rows, k=count // 8)

    def sent_at(self) -> datetime:
        minutes = self.random.choice([0, 15, 30, 60, 90, 150, 719, 720, 2160, 2190])
        return at(minutes=minutes, microseconds=self.random.choice([0, 0, 0, 1, -1]))

    def log(self) -> list[tuple]:
        next_offset, messages = Counter(), []
        for topic, count in {
            "orders": 500,
            "orderitems": 700,
            "orders_dlq": 9,
            "preorders": 9,
            "Orders": 3,
        }.items():
            for text in self.with_repeats(
                lambda: self.text(ITEMS if topic == ITEMS.topic else ORDERS), count
            ):
                partition = self.random.choice([0, 0, 1, 2, 3, 31])
                next_offset[topic, partition] += self.random.choice(
                    [1] * 20 + [2, 499, 65_535, 2**33]
                )
                messages.append(
                    message(
                        topic,
                        next_offset[topic, partition],
                        text,
                        self.sent_at(),
                        partition,
                    )
                )
        self.random.shuffle(messages)
        return messages

    def payment(self) -> str:
        amount = self.pick(100, 100, 100, 100.004, 200, *INVALID_VALUES)
        tender = self.pick(
            *[{"Amount": amount, "Kind": "card"}] * 20,
            '{"Amount": 9}',
            [{"Amount": 9}],
            *INVALID_VALUES,
        )
        settled = self.pick(*[True] * 12, False, "true", 1, *INVALID_VALUES)
        fields = [
            ("OrderID", self.order_id(among=400)),
            ("Settled", settled),
            ("Tender", tender),
        ]
        return json.dumps(dict(self.random.sample(fields, 3)))

    def strays(self) -> list[tuple]:
        """Generate payment, dead-letter and offline-till item messages in a dedicated partition."""
        offline_items = [
            (f"x{index % 25}", schemas.OFFLINE_ORDER_ID, *self.item()[2:])
            for index in range(30)
        ]
        topic_payloads = [
            *(
                (schemas.PAYMENTS.topic, text)
                for text in self.with_repeats(self.payment, 300)
            ),
            *(
                (schemas.DEAD_LETTER_TOPIC, text)
                for text in self.with_repeats(lambda: self.text(ORDERS), 80)
            ),
            *((ITEMS.topic, encode_record(ITEMS, record)) for record in offline_items),
        ]
        return [
            message(topic, offset, text, self.sent_at(), 7)
            for offset, (topic, text) in enumerate(topic_payloads)
        ]

    def archive_file(self, part_number: int) -> tuple:
        feed = self.random.choice(schemas.FEEDS)
        lines = [
            self.pick(
                *[self.payload(feed)] * 8, "", "cut\roff", "{}", " ", null_share=0
            )
            for _ in range(self.random.choice([0, 1, 20]))
        ]
        epoch_seconds = 1_704_067_200 + self.random.choice([-1, 0, 5, 86_399, 86_400])
        return f"/{feed.topic}/{epoch_seconds}/part-{part_number}.json", "\n".join(
            lines
        )

    def tables(self) -> dict[str, list]:
        log = self.log() + EdgeCaseData(seed=2).strays()
        min_offset = min(row[2] for row in log if row[:2] == ("orders", 0))
        max_offset = max(row[2] for row in log if row[:2] == ("orders", 0))
        return {
            "broker_log": log,
            "consumer_offsets": [
                ("0", "orders", 0, min_offset),
                ("0", "orders", 1, 0),
                ("0", "orderitems", 2, 2**34),
                ("0", "orders", 8, 5),
                ("a/b c", "orders", 0, max_offset + 1),
                ("a/b c", "orders", 1, 2**60),
                ("a/b c", "preorders", 0, 0),
                ("a/b c", "gone", 0, 0),
            ],
            "bronze_order_backlog": self.with_repeats(
                lambda: (self.text(ORDERS), self.sent_at()), 400
            ),
            "bronze_item_backlog": self.with_repeats(
                lambda: (self.text(ITEMS), self.sent_at()), 400
            ),
            "archive_files": [
                *map(self.archive_file, range(60)),
                ("/orders/999999999/idle.json", "\n"),
            ],
            "store_orders": [*self.with_repeats(self.order, 700), *[(None,) * 7] * 2],
            "order_items": [*self.with_repeats(self.item, 1200), *[(None,) * 7] * 2],
            "till_lines": self.with_repeats(self.till_line, 300),
            "menu": MENU,
            "menu_file": list(enumerate(PRICE_LIST, 5))[::-1],
            "stores": STORES,
        }
