"""Arrow UDFs for zlib compression and decompression, which Spark has no built-in functions for.

Both propagate nulls, so ``deflate(when(oversize, text))`` sends Python only the few values that
need compressing. The UDFs are closures, so executors do not need this package installed.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def deflate(text: Column) -> Column:
    """Compress UTF-8 text with zlib."""

    @arrow_udf("binary")
    def zlib_deflate(values: pa.Array) -> pa.Array:
        compressed = [
            None if value is None else zlib.compress(value)
            for value in values.to_pylist()
        ]
        return pa.array(compressed, pa.binary())

    return zlib_deflate(text.cast("binary"))


def inflate(compressed: Column) -> Column:
    """Decompress zlib data to text, returning null if it is corrupt, truncated or not UTF-8."""

    def try_decompress(value: bytes | None) -> str | None:
        try:
            return None if value is None else zlib.decompress(value).decode("utf-8")
        except (zlib.error, UnicodeDecodeError):
            return None

    @arrow_udf("string")
    def zlib_inflate(values: pa.Array) -> pa.Array:
        return pa.array(
            [try_decompress(value) for value in values.to_pylist()], pa.string()
        )

    return zlib_inflate(compressed)
