"""Similarity joins inside one collection: all-pairs top-k and near duplicates.

Near duplicates use random-hyperplane LSH (Charikar, 2002): each unit vector
gets ``bands * bits`` sign bits; two vectors become candidates when one band
of bits matches. Candidates are verified exactly in NumPy and only qualifying
pairs leave the task. A bucket holding a large share of the collection is cut
into chunks, and each pair of chunks is its own group, so no task holds more
than two chunks; the hashing never decides a result, only which pairs are scored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsearch.operators.index import unit_rows
from shelfsearch.operators.search import vectors_of

PAIR_SCHEMA = "doc_a long, doc_b long, cosine double"


def lsh_planes(dim: int, bands: int, bits: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((dim, bands * bits))


def band_keys(V: np.ndarray, planes: np.ndarray, bands: int, bits: int) -> np.ndarray:
    """(n, bands) integer keys: the sign bits of each band packed into one number."""
    signs = (V @ planes) >= 0
    weights = (1 << np.arange(bits)).astype(np.int64)
    return np.stack([signs[:, b * bits:(b + 1) * bits].astype(np.int64) @ weights for b in range(bands)], axis=1)


def near_duplicate_pairs(docs: DataFrame, threshold: float = 0.99, dim: int = 64, bands: int = 6,
                         bits: int = 16, seed: int = 17, max_group: int = 2000) -> DataFrame:
    """Pairs (doc_a < doc_b) of rows whose unit vectors have cosine >= ``threshold``.

    ``docs`` has ``doc_id, vector``; zero vectors have no direction and are skipped.
    A pair is reported from the first band in which it collides, so each
    qualifying pair is emitted once without a distinct over all pairs. With
    6 bands of 16 bits a pair at cosine 0.99 collides in some band with
    probability above 0.98.
    """
    planes = lsh_planes(dim, bands, bits, seed)

    def keys(it):
        for pdf in it:
            V = vectors_of(pdf["vector"], dim)
            nz = np.sqrt((V * V).sum(axis=1)) > 0
            pdf, V = pdf[nz], V[nz]
            if len(pdf) == 0:
                continue
            U = unit_rows(V)
            K = band_keys(U, planes, bands, bits)
            yield pd.DataFrame({"doc_id": pdf["doc_id"].to_numpy(dtype=np.int64),
                                "unit": list(U.astype(np.float64)),
                                "keys": list(K)})

    keyed = docs.select("doc_id", "vector").mapInPandas(
        keys, "doc_id long, unit array<double>, keys array<long>")
    exploded = keyed.select("doc_id", "unit", "keys", F.posexplode("keys").alias("band", "key"))
    sizes = exploded.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n"))
    multi = sizes.where(F.col("n") >= 2).withColumn(
        "chunks", F.greatest(F.lit(1), F.ceil(F.col("n") / F.lit(max_group))).cast("int"))
    members = exploded.join(multi.drop("n"), ["band", "key"], "inner").withColumn(
        "chunk", F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int"))
    paired = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "band", "key", "doc_id", "unit", "keys", "chunk",
        F.least("chunk", "other").alias("ca"), F.greatest("chunk", "other").alias("cb"))
    group = ["band", "key", "ca", "cb"]
    spark = docs.sparkSession
    n_parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    grouped = paired.repartition(n_parts, *group).sortWithinPartitions(*group)

    def verify_group(pdf: pd.DataFrame) -> tuple:
        band = int(pdf["band"].iloc[0])
        ca, cb = int(pdf["ca"].iloc[0]), int(pdf["cb"].iloc[0])
        left = pdf[pdf["chunk"] == ca]
        right = pdf[pdf["chunk"] == cb]
        if len(left) == 0 or len(right) == 0:
            return None
        A = np.stack(left["unit"].values)
        B = np.stack(right["unit"].values)
        S = A @ B.T
        ia, ib = np.nonzero(S >= threshold)
        ida = left["doc_id"].to_numpy()[ia]
        idb = right["doc_id"].to_numpy()[ib]
        keep = ida < idb if ca == cb else ida != idb
        ia, ib, ida, idb = ia[keep], ib[keep], ida[keep], idb[keep]
        if band > 0 and len(ia):
            KA = np.stack(left["keys"].values)
            KB = np.stack(right["keys"].values)
            earlier = (KA[ia, :band] == KB[ib, :band]).any(axis=1)
            ia, ib, ida, idb = ia[~earlier], ib[~earlier], ida[~earlier], idb[~earlier]
        return np.minimum(ida, idb), np.maximum(ida, idb), S[ia, ib]

    def pairs_of(groups: pd.DataFrame):
        out_a, out_b, out_c = [], [], []
        for _, g in groups.groupby(group, sort=False):
            res = verify_group(g)
            if res is not None and len(res[0]):
                out_a.append(res[0])
                out_b.append(res[1])
                out_c.append(res[2])
        if out_a:
            yield pd.DataFrame({"doc_a": np.concatenate(out_a), "doc_b": np.concatenate(out_b),
                                "cosine": np.concatenate(out_c)})

    def verify(it):
        # Rows arrive sorted by group: finish each group as soon as the next one
        # starts, so a task holds one group (at most two chunks) plus one batch.
        pending = None
        for pdf in it:
            if len(pdf) == 0:
                continue
            pdf = pdf if pending is None else pd.concat([pending, pdf], ignore_index=True)
            last = tuple(pdf[group].iloc[-1])
            tail = (pdf[group] == pd.Series(last, index=group)).all(axis=1)
            done, pending = pdf[~tail], pdf[tail]
            if len(done):
                yield from pairs_of(done)
        if pending is not None and len(pending):
            yield from pairs_of(pending)

    return grouped.mapInPandas(verify, PAIR_SCHEMA)


def modal_width(df: DataFrame, vec_col: str) -> int | None:
    """The most common vector width (ties to the smaller width); one tiny aggregate."""
    row = (df.where(F.col(vec_col).isNotNull()).groupBy(F.size(vec_col).alias("w")).count()
           .orderBy(F.col("count").desc(), F.col("w").asc()).first())
    return None if row is None else int(row["w"])

