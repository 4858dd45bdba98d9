"""Generate synthetic orders at any scale for load tests and demos."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.draws import random_choice, random_int, random_uuid
from tillstream.functions.orders import due_date, global_store_id, line_total
from tillstream.operators.relational import broadcast_if_small
from tillstream.operators.sequencing import NumberedRows, with_sequence
from tillstream.schemas import COUNTRIES, PAYMENT_METHODS

# Inclusive ranges for generated values.
STORE_ID_RANGE = (1, 50)
LEAD_MINUTES_RANGE = (2, 10)
LINES_PER_ORDER_RANGE = (1, 5)
QUANTITY_RANGE = (1, 3)


@dataclass(frozen=True)
class SyntheticOrders:
    """Seeded, deterministic generator of orders and their lines.

    Every value is a hash of the seed, the country and the order and line number. Orders and lines are therefore
    consistent even though they are computed separately, and tasks run independently. All orders are placed
    at `base_time`, which is treated as UTC if it is timezone-naive.
    """

    menu: DataFrame
    orders_per_country: int
    base_time: datetime
    countries: Sequence[str] = COUNTRIES
    seed: int = 0

    def _identity(self, salt: str, *extra_columns: str) -> list[Column]:
        columns = ("country", "order_no", *extra_columns)
        return [F.lit(self.seed).cast("bigint"), F.lit(salt), *map(F.col, columns)]

    @cached_property
    def _numbered_menu(self) -> NumberedRows:
        """The menu with a row index. Items are sampled by index, so item ids need not be contiguous."""
        numbered = with_sequence(
            self.menu.orderBy("item_id", "item_name", "price"), "menu_place"
        )
        if numbered.row_count == 0 and self.orders_per_country > 0:
            raise ValueError("cannot generate orders from an empty menu")
        return numbered

    def items(self) -> DataFrame:
        menu, menu_size = self._numbered_menu
        orders = menu.sparkSession.range(1, self.orders_per_country + 1).select(
            F.explode(F.lit(list(dict.fromkeys(self.countries)))).alias("country"),
            F.col("id").alias("order_no"),
        )
        line_count = random_int(self._identity("lines"), *LINES_PER_ORDER_RANGE)
        lines = (
            orders.withColumn("order_id", random_uuid(self._identity("order id")))
            .withColumn("line_no", F.explode(F.sequence(F.lit(1), line_count)))
            .withColumn(
                "menu_place",
                random_int(self._identity("item", "line_no"), 0, menu_size - 1),
            )
            .withColumn(
                "quantity",
                random_int(self._identity("quantity", "line_no"), *QUANTITY_RANGE),
            )
        )
        return lines.join(broadcast_if_small(menu), "menu_place").select(
            "country",
            "order_no",
            "line_no",
            random_uuid(self._identity("line id", "line_no")).alias("order_item_id"),
            "order_id",
            "item_id",
            "item_name",
            "quantity",
            F.col("price").alias("unit_price"),
            line_total(F.col("quantity"), F.col("price")).alias("total_price"),
        )

    def orders(self) -> DataFrame:
        """Generate orders. Each order's lines are generated in one task, so aggregating them needs no shuffle."""
        placed_at = F.lit(
            self.base_time
            if self.base_time.tzinfo
            else self.base_time.replace(tzinfo=UTC)
        )
        store_id = random_int(self._identity("store"), *STORE_ID_RANGE)
        totals = (
            self.items()
            .groupBy("country", "order_no")
            .agg(
                F.max("line_no").alias("line_count"),
                F.sum("total_price").alias("total_amount"),
            )
        )
        return totals.select(
            "country",
            "order_no",
            random_uuid(self._identity("order id")).alias("order_id"),
            due_date(
                placed_at, random_int(self._identity("lead"), *LEAD_MINUTES_RANGE)
            ).alias("order_date"),
            store_id.alias("store_id"),
            global_store_id(F.col("country"), store_id).alias("global_id"),
            random_choice(self._identity("payment"), PAYMENT_METHODS).alias(
                "payment_method"
            ),
            "line_count",
            "total_amount",
        )
