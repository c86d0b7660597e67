"""Search over vectors stored as short codes: product quantisation (Jégou, Douze and Schmid, 2011).

A vector is cut into parts, and each part is replaced by the number of the
nearest entry of its codebook, one byte each. A search reads the codes alone and puts the
entries that they name together, a few rows at a time, which scores them by a matrix product.
Only the best candidates are scored again with their full vectors.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsearch.functions.vectors import dot
from shelfsearch.operators.search import top_k_by_dot
from shelfsearch.sinks.files import append_collection, exists

PARTS = 16
ENTRIES = 256
#: Vectors that codebooks are fitted on, at most; every document is encoded.
SAMPLE_ROWS = 20_000
PASSES = 12
CANDIDATES = 100


def _nearest(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The nearest entry of each vector; the squared length of the vector itself plays no part."""
    return np.argmin((entries * entries).sum(axis=1) - 2 * vectors @ entries.T, axis=1)


def fit_codebooks(sample: np.ndarray, parts: int = PARTS, seed: int = 7) -> np.ndarray:
    """Codebooks of shape (parts, 256, width of a part), each by k-means over its part of the sample."""
    rng = np.random.default_rng(seed)
    books = []
    for part in np.split(sample, parts, axis=1):
        distinct = np.unique(part, axis=0)
        entries = distinct[rng.permutation(len(distinct))[:ENTRIES]]
        for _ in range(PASSES if len(distinct) > ENTRIES else 0):
            nearest = _nearest(part, entries)
            count = np.bincount(nearest, minlength=len(entries))
            sums = np.stack([np.bincount(nearest, column, len(entries)) for column in part.T], axis=1)
            entries = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], entries)
        books.append(np.vstack([entries, np.zeros((ENTRIES - len(entries), part.shape[1]))]))
    return np.stack(books).astype(np.float32)


def _finite(vectors: pd.Series) -> np.ndarray:
    return np.clip(np.stack([np.asarray(v, np.float64) for v in vectors]), -1e9, 1e9)


def encode(docs: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``doc_id, code``: one byte for each part of a document's vector."""
    books = codebooks.astype(np.float64)

    @F.pandas_udf("binary")
    def code(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        parts = np.split(_finite(vectors), len(books), axis=1)
        codes = np.stack([_nearest(part, book) for part, book in zip(parts, books)], axis=1).astype(np.uint8)
        return pd.Series([row.tobytes() for row in codes])
    return docs.select("doc_id", code("vector").alias("code"))


def read_codebooks(spark: SparkSession, root: str) -> np.ndarray:
    rows = spark.read.parquet(os.path.join(root, "codebooks")).orderBy("part").collect()
    return np.stack([np.frombuffer(r["entries"], np.float32).reshape(ENTRIES, -1) for r in rows])


def add_codes(docs: DataFrame, root: str) -> DataFrame:
    """Encode documents (``doc_id, vector``) that have no code at ``root`` yet; returns all codes.

    The first call fits the codebooks on a sample and stores them; later ones only read them.
    """
    spark, codes = docs.sparkSession, os.path.join(root, "codes")
    if not exists(spark, os.path.join(root, "codebooks")):
        rows = docs.orderBy(F.xxhash64("doc_id")).select("vector").limit(SAMPLE_ROWS).toPandas()["vector"]
        books = fit_codebooks(_finite(rows) if len(rows) else np.zeros((1, PARTS)))
        made = [(i, book.tobytes()) for i, book in enumerate(books)]
        spark.createDataFrame(made, "part int, entries binary").coalesce(1).write.parquet(os.path.join(root, "codebooks"))
    if exists(spark, codes):
        docs = docs.join(spark.read.parquet(codes).select("doc_id"), "doc_id", "left_anti")
    append_collection(encode(docs, read_codebooks(spark, root)), codes)
    return spark.read.parquet(codes)


def search_codes(codes: DataFrame, codebooks: np.ndarray, docs: DataFrame, queries: DataFrame, k: int = 5,
                 candidates: int = CANDIDATES) -> DataFrame:
    """``query_id, rank, doc_id, score``: the best of each query's candidates by their full vectors.

    All documents are ranked by their codes; only the ``candidates`` best of a query meet their
    vectors. With as many candidates as documents the result is exact.
    """
    parts, _, width = codebooks.shape

    def reader(codes: pd.Series) -> np.ndarray:
        code = np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), parts)
        return codebooks[np.arange(parts), code].reshape(len(codes), parts * width).astype(np.float64)
    asked = queries.where("vector is not null").select("query_id", "vector")
    best = top_k_by_dot(codes, asked, k=candidates, dim=parts * width, vec_col="code", reader=reader)
    scored = (docs.select("doc_id", "vector").join(best.select("query_id", "doc_id"), "doc_id")
              .join(asked.withColumnRenamed("vector", "_asked"), "query_id")
              .select("query_id", "doc_id", dot(F.col("_asked"), F.col("vector")).alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
