"""Deterministic pseudorandom values.

Each value is derived from a hash of its seed columns, so it is stable across repartitioning
and task retries, which `rand` and `uuid` do not guarantee.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_int(seed_columns: Sequence[Column], low: int, high: int) -> Column:
    """Generate a uniformly distributed integer from `low` to `high`, inclusive."""
    return (F.pmod(F.xxhash64(*seed_columns), F.lit(high - low + 1)) + low).cast("int")


def random_choice(seed_columns: Sequence[Column], values: Sequence[str]) -> Column:
    """Choose one of `values` with uniform probability."""
    return F.element_at(F.lit(list(values)), random_int(seed_columns, 1, len(values)))


def random_uuid(seed_columns: Sequence[Column]) -> Column:
    """Generate a lowercase version 4 UUID."""
    digest = F.md5(
        F.concat_ws("/", *(column.cast("string") for column in seed_columns))
    )
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    return F.concat_ws(
        "-",
        digest.substr(1, 8),
        digest.substr(9, 4),
        F.concat(F.lit("4"), digest.substr(14, 3)),
        F.concat(variant, digest.substr(18, 3)),
        digest.substr(21, 12),
    )
