"""Opening a stored vector collection for search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsearch.functions.vectors import searchable
from shelfsearch.spec import DEFAULT_DIM, DEFAULT_MODEL_ID


def read_collection(spark: SparkSession, target: str, fmt: str = "parquet", options: dict | None = None,
                    model_id: str = DEFAULT_MODEL_ID, dim: int = DEFAULT_DIM,
                    only_searchable: bool = True) -> DataFrame:
    """Stored documents; by default only those whose vector can be scored by ``model_id``."""
    reader = spark.read.format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load(target)
    return searchable_rows(df, model_id, dim) if only_searchable else df


def searchable_rows(df: DataFrame, model_id: str = DEFAULT_MODEL_ID, dim: int = DEFAULT_DIM) -> DataFrame:
    """Rows whose vector is whole (``dim`` elements, no null or NaN) and from ``model_id``."""
    return df.where(searchable("vector", "model_id", model_id, dim))


def open_for_search(df: DataFrame, model_id: str = DEFAULT_MODEL_ID, dim: int = DEFAULT_DIM) -> DataFrame:
    """The searchable rows of a collection; an error if it holds vectors, but none of this model and width.

    Usually the first file answers that; only a collection that doesn't fit is read as a whole.
    """
    fitting = searchable_rows(df, model_id, dim)
    if fitting.select("vector").head(1):
        return fitting
    found = df.where("size(vector) > 0").groupBy("model_id", F.size("vector").alias("width")).count().orderBy(F.desc("count")).head(5)
    if found:
        made = ", ".join(f"{r['model_id']} ({r['width']} wide)" for r in found)
        raise ValueError(f"the collection can't be searched with {model_id} ({dim} wide), its vectors are of {made}")
    return fitting
