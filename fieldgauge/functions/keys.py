"""Extract the components encoded in a document key. Short keys yield partial or empty values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import substring, when

KEY = "tpt_id_key"


def indication(key: Column | str = KEY) -> Column:
    return substring(key, 1, 1)


def trial_type(key: Column | str = KEY) -> Column:
    return substring(key, 2, 1)


def year_digits(key: Column | str = KEY) -> Column:
    return substring(key, 3, 2)


def year(key: Column | str = KEY) -> Column:
    """Return the four-digit year (20xx), or null unless both year characters are ASCII digits."""
    digits = year_digits(key)
    return when(digits.rlike("[0-9]{2}"), digits.try_cast("int") + 2000)


def country(key: Column | str = KEY) -> Column:
    return substring(key, 5, 3)


def suffix(key: Column | str = KEY) -> Column:
    return substring(key, 10, 12)
