"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    lit,
    log2,
    sequence,
    size,
    split,
    transform,
    when,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots and backticks."""
    return col("`{}`".format(name.replace("`", "``")))


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def literal_array(values: Iterable[int | float | bool], element_type: str) -> Column:
    """Build a non-empty array literal, sent to the JVM as a single string to avoid one Py4J call per element."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of a non-empty array.

    Uses a Hillis-Steele (doubling) scan, because appending one element at a time would be quadratic.
    """

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            sums, lambda x, i: x + when(i >= stride, sums[i - stride]).otherwise(0)
        )

    return bind_once(
        values,
        lambda arr: aggregate(
            sequence(lit(0), log2(size(arr)).cast("int")), arr, add_shifted
        ),
    )
