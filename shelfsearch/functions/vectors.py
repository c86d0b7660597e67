"""Vector column expressions: what can be searched, and how to score it in SQL.

Scoring whole collections runs in NumPy inside partitions (see
``operators.search``); these expressions decide which rows take part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfsearch.spec import DEFAULT_DIM, DEFAULT_MODEL_ID


def vector_is_scorable(vector: Column, dim: int = DEFAULT_DIM) -> Column:
    """Non-null vector of exactly ``dim`` elements, none null or NaN."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x))
    return vector.isNotNull() & (F.size(vector) == dim) & ~bad


def searchable(vector: str = "vector", model_col: str = "model_id",
               model_id: str = DEFAULT_MODEL_ID, dim: int = DEFAULT_DIM) -> Column:
    """A stored document can be scored when its vector is whole and from the query model."""
    return vector_is_scorable(F.col(vector), dim) & (F.col(model_col) == model_id)


def dot(a: Column, b: Column) -> Column:
    """Dot product of two float arrays in double, summed in element order."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))
