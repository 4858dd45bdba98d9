"""Business rules that tills use to derive order fields."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.clock import MINUTE, add_seconds, format_order_date


def global_store_id(country: Column, store_id: Column) -> Column:
    """Concatenate the country's first three characters, `-` and the store id. India and Indonesia share a prefix."""
    return F.concat(F.substring(country, 1, 3), F.lit("-"), store_id.cast("string"))


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Multiply quantity by price, rounding half to even at two decimal places. Integer prices yield a bigint."""
    return F.bround(quantity.cast("bigint") * unit_price, 2)


def due_date(ordered_at: Column, lead_minutes: Column) -> Column:
    """Return the time the order is due, formatted as an order date string."""
    return format_order_date(
        add_seconds(ordered_at, lead_minutes.cast("bigint") * MINUTE)
    )


def normalize_spelling(text: Column, canonical_values: Sequence[str]) -> Column:
    """Trim `text` and map it to the matching canonical value, if any, ignoring ASCII case."""
    trimmed = F.trim(text)
    lowercased = F.translate(trimmed, ascii_uppercase, ascii_lowercase)
    lookup = F.create_map(
        *(F.lit(form) for value in canonical_values for form in (value.lower(), value))
    )
    return F.when(text.isin(*canonical_values), text).otherwise(
        F.coalesce(lookup[lowercased], trimmed)
    )


def parse_strict_int(text: Column) -> Column:
    """Parse `text` as a 32-bit integer. Return null unless it contains only an optional sign and decimal digits."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def size_band(amount: Column, bands_per_doubling: int) -> Column:
    """Return the zero-based log-scale band for a positive amount, -1 for zero, or -2 for a negative amount."""
    return (
        F.when(
            amount > 0,
            F.floor(F.log2(F.greatest(amount, F.lit(1))) * bands_per_doubling),
        )
        .when(amount == 0, -1)
        .when(amount < 0, -2)
        .cast("int")
    )
