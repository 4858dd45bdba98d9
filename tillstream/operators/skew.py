"""Salted joins for skewed join keys.

Adaptive query execution splits a skewed partition only if both sides of the join come directly from a shuffle. A
lookup table that was just aggregated on the join key does not, so such joins are salted here.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.relational import unique_column_name

KEY_BUCKETS = 4096
MIN_ROWS_PER_SALT = 20_000


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS)).cast("int")


@dataclass(frozen=True)
class HotKeys:
    """The skewed hash buckets of a join key. `pieces` maps each one to its number of salt values."""

    key: str
    pieces: dict[int, int]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        min_rows_per_salt: int = MIN_ROWS_PER_SALT,
        weight: Column | int = 1,
    ) -> "HotKeys":
        """Detect skewed buckets from row counts weighted by `weight`. Collects at most `KEY_BUCKETS` counts."""
        counts = dict(df.groupBy(_bucket(key)).agg(F.sum(F.lit(weight))).collect())
        rows_per_salt = max(2 * sum(counts.values()) / KEY_BUCKETS, min_rows_per_salt)
        return cls(
            key,
            {
                bucket: math.ceil(n / rows_per_salt)
                for bucket, n in counts.items()
                if n > rows_per_salt
            },
        )

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Perform the salted equivalent of `facts.join(lookup, key, how)` for an inner, left, semi or anti join.

        Fact rows in a skewed bucket are salted with a hash of the `spread_by` columns (all columns by default),
        so these should vary between rows. The bucket's lookup rows are replicated for every salt value, which at
        most doubles the lookup table.
        """
        if not self.pieces:
            return facts.join(lookup, self.key, how)
        salt_counts = F.create_map(
            *(F.lit(value) for entry in self.pieces.items() for value in entry)
        )
        num_salts = F.coalesce(salt_counts[_bucket(self.key)], F.lit(1))
        salt_col = unique_column_name(facts, "_piece")
        salted = facts.withColumn(
            salt_col,
            F.pmod(F.xxhash64(*(spread_by or facts.columns)), num_salts).cast("int"),
        )
        replicated = lookup.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated, [self.key, salt_col], how).drop(salt_col)
