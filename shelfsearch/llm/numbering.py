"""Gapless numbers for the rows of a group, whatever the group's size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task numbers on average; a larger group is numbered in several parts.
PART_ROWS = 100_000


def number_rows(rows: DataFrame, by: list[str], key: list[str], n_rows: int, name: str = "number") -> DataFrame:
    """Adds ``name``: 0, 1, 2 ... within each group of ``by``, in an order that a hash of ``key`` gives.

    Groups are split by that hash and the parts' counts are added up before
    each part, so a group with most of the rows is numbered by many tasks.
    ``rows`` must be a stored table and ``key`` should tell its rows apart.
    """
    parts = max(1, -(-n_rows // PART_ROWS))
    split = rows.withColumn("_part", F.pmod(F.xxhash64(*key), F.lit(parts)))
    before = (split.groupBy(*by, "_part").count()
              .withColumn("_before", F.sum("count").over(Window.partitionBy(*by).orderBy("_part")) - F.col("count"))
              .drop("count"))
    inside = F.row_number().over(Window.partitionBy(*by, "_part").orderBy(*key)) - 1
    return (split.withColumn("_inside", inside).join(before, [*by, "_part"])
            .withColumn(name, (F.col("_inside") + F.col("_before")).cast("long"))
            .select(*rows.columns, name))
