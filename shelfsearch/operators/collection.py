"""Keeping a vector collection healthy: duplicates, compaction, audits, upserts.

Per-key choices use ``max_by`` / ``min_by`` aggregates rather than windows:
they aggregate partially before the shuffle, so a hot key (a product with a
large share of all events) is reduced on every executor before it meets others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsearch.functions.vectors import norm
from shelfsearch.spec import DEFAULT_DIM, DEFAULT_MODEL_ID

SOURCE = ["source_topic", "source_partition", "source_offset"]


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], keep: list[str],
                   count_as: str | None = None) -> DataFrame:
    """Per key, the ``keep`` columns of the row with the greatest ``order``."""
    best = F.max_by(F.struct(*keep), F.struct(*order)).alias("_best")
    aggs = [best] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col(f"_best.{c}").alias(c) for c in keep]]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def collection_duplicates(coll: DataFrame) -> DataFrame:
    """Source messages stored more than once, with their sorted doc ids."""
    return (coll.groupBy(*SOURCE)
            .agg(F.count(F.lit(1)).alias("n_docs"), F.array_sort(F.collect_list("doc_id")).alias("doc_ids"),
                 F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("last_ingested_at"))
            .where(F.col("n_docs") >= 2))


def compact_collection(coll: DataFrame) -> DataFrame:
    """One document per source message: the earliest ingested, ties to the smaller doc id."""
    cols = coll.columns
    first = F.min_by(F.struct(*cols), F.struct("ingested_at", "doc_id")).alias("_keep")
    return coll.groupBy(*SOURCE).agg(first).select("_keep.*").select(*cols)


def vector_problems(vector: Column | None = None, model: Column | None = None,
                    model_id: str = DEFAULT_MODEL_ID, dim: int = DEFAULT_DIM,
                    unit_tolerance: float = 1e-3) -> Column:
    """Sorted codes of everything that keeps a stored vector from being searched."""
    vector = F.col("vector") if vector is None else vector
    model = F.col("model_id") if model is None else model
    n = F.size(vector)
    has_nan = F.exists(vector, lambda x: x.isNull() | F.isnan(x))
    has_inf = F.exists(vector, lambda x: F.abs(x) == F.lit(float("inf")))
    finite_full = vector.isNotNull() & (n == dim) & ~has_nan & ~has_inf
    codes = F.array(
        F.when(vector.isNull(), F.lit("null_vector")),
        F.when(vector.isNotNull() & (n == 0), F.lit("empty_vector")),
        F.when(vector.isNotNull() & (n > 0) & (n != dim), F.lit("wrong_width")),
        F.when(~F.coalesce(model == model_id, F.lit(False)), F.lit("model_mismatch")),
        F.when(vector.isNotNull() & has_nan, F.lit("nan_element")),
        F.when(finite_full & (F.abs(norm(vector) - 1.0) > unit_tolerance), F.lit("not_unit")),
    )
    return F.array_sort(F.array_compact(codes))


def collection_vector_audit(coll: DataFrame, model_id: str = DEFAULT_MODEL_ID, dim: int = DEFAULT_DIM) -> DataFrame:
    """Documents whose vector cannot be searched or looks wrong, with every problem."""
    return (coll.select("doc_id", vector_problems(F.col("vector"), F.col("model_id"), model_id, dim).alias("problems"))
            .where(F.size("problems") > 0))


def upsert_latest(current: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Merge changes into a collection so each key keeps only its newest row.

    Both inputs carry ``_time`` (ingest time or event time), ``_prio`` (1 for a
    change, which wins a tie in time) and ``_tb1, _tb2`` tie-breakers. Rows with
    a null key pass through unchanged.
    """
    rows = current.unionByName(changes)
    keyed = rows.where(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull())
    passthrough = rows.where(F.col(keys[0]).isNull() | F.col(keys[1]).isNull())
    value_cols = [c for c in rows.columns if c not in keys]
    best = latest_per_key(keyed, keys, ["_time", "_prio", "_tb1", "_tb2"], value_cols)
    return best.unionByName(passthrough.select(*keys, *value_cols))
