"""Deterministic hashing used to derive and generate records.

``h(s)`` is the first 8 hex digits of MD5(s) read as an unsigned 32-bit
integer. It depends only on its input, never on partitioning, so generated
tables are the same on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_int(s: Column) -> Column:
    """First 8 hex digits of MD5 of the UTF-8 text, as a non-negative bigint."""
    return F.conv(F.substring(F.md5(s), 1, 8), 16, 10).cast("bigint")


def pick(values: tuple[str, ...] | list[str], h: Column) -> Column:
    """Zero-based item ``h % n`` of a list of values."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(h, F.lit(len(values))) + 1).cast("int"))
