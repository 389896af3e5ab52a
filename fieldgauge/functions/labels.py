"""Column expressions for field label sets and text normalization."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    expr,
    lit,
    sort_array,
    translate,
)

SEPARATOR = "|"


def sorted_distinct_labels(labels: Column | str) -> Column:
    """Return the distinct non-null labels in code point order; a null array stays null."""
    return sort_array(array_except(labels, expr("array(string(NULL))")))


def join_labels(labels: Column | str) -> Column:
    """Join the sorted distinct labels into the delimited string used in reports."""
    return array_join(sorted_distinct_labels(labels), SEPARATOR)


def normalize_label(label: Column) -> Column:
    """Trim ASCII whitespace and uppercase ASCII letters, leaving other characters unchanged."""
    trimmed = btrim(label, lit(string.whitespace))
    return translate(trimmed, string.ascii_lowercase, string.ascii_uppercase)
