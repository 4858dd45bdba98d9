"""Arithmetic and aggregate expressions shared by the reports."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def total(values: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def top_value(value_column: str, weight_column: str) -> Column:
    """Return the non-null value with the highest weight, or null if there is none. Break ties by smallest value."""
    return F.min_by(
        value_column,
        F.when(
            F.col(value_column).isNotNull(),
            F.struct(-F.col(weight_column), value_column),
        ),
    )


def share_within(value_column: str, *keys: str) -> Column:
    """Return `value_column` as a fraction of its total per `keys` group. Intended for pre-aggregated rows."""
    return F.try_divide(
        F.col(value_column), F.sum(value_column).over(Window.partitionBy(*keys))
    )


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division. Unlike floating-point division, this is exact for any 64-bit value."""
    return F.call_function("div", dividend, F.lit(divisor))


def join_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, preserving order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
