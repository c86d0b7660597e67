"""Inverted-file vector index (Jégou, Douze and Schmid, 2011) as DataFrame jobs.

* ``assign_lists`` puts each document in the list of its best centroid (an
  Arrow UDF with the centroid table, a fixed small matrix, in its closure).
* ``train_centroids`` runs k-means: MLlib's k-means|| picks the start, then
  Lloyd iterations run as one pass each over the collection (per-partition
  partial sums, a tiny aggregate) until the centroids are a fixed point.
* ``probe_lists`` gives each query the nearest lists whose documents reach a
  candidate budget; the search then reads only those list partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsearch.operators.search import (CANDIDATE_SCHEMA, LONGEST_ROUGH, TILE_CELLS, Search, dots_of_pairs, in_cells, lengths, score_cells,
                                          sequential_dot, vectors_of)
from shelfsearch.sources.tables import materialize

ASSIGN_SCHEMA = "list_id int, score double"
#: Documents of a list, and queries of it, that meet in one task.
LIST_ROWS = 131_072


def unit_rows(V: np.ndarray) -> np.ndarray:
    n = np.sqrt((V * V).sum(axis=1, keepdims=True))
    return np.where(n > 0, V / np.where(n > 0, n, 1.0), V)


def row_tiles(rows: int, columns: int) -> list[slice]:
    """Slices of so many rows that a matrix of them by ``columns`` stays small."""
    step = max(1, TILE_CELLS // max(1, columns))
    return [slice(lo, lo + step) for lo in range(0, rows, step)]


def nearest_by_dot(V: np.ndarray, C: np.ndarray):
    """Best centroid by dot product; ties to the smaller position.

    A few rows at a time meet all centroids, however many these are. A matrix product finds the centroids
    that are best but for rounding; only their products are summed in element order.
    """
    best, score = np.zeros(len(V), np.int64), np.zeros(len(V))
    long = lengths(C).max(initial=0)
    for at in row_tiles(len(V), len(C)):
        rows, size = V[at], lengths(V[at])
        if not max(long, size.max()) < LONGEST_ROUGH:
            S = sequential_dot(rows, C)
            best[at] = np.argmax(S, axis=1)
            score[at] = S[np.arange(len(rows)), best[at]]
            continue
        rough = rows @ C.T
        slack = (C.shape[1] + 8) * 2.0 ** -51 * long * size + 1e-300
        r, c = np.nonzero(rough >= (rough.max(axis=1) - slack)[:, None])
        exact = dots_of_pairs(rows, C, r, c)
        order = np.lexsort((c, -exact, r))
        first = order[np.r_[True, np.diff(r[order]) != 0]]
        best[at], score[at] = c[first], exact[first]
    return best, score


def nearest_by_distance(V: np.ndarray, C: np.ndarray, chunk: int = 2048):
    """Nearest centroid by Euclidean distance; ties to the smaller position.

    A matrix product finds the nearest one; only where others are as near but for rounding are the differences taken.
    """
    best = np.zeros(len(V), dtype=np.int64)
    dist = np.zeros(len(V), dtype=np.float64)
    lengths = (C * C).sum(axis=1)
    for lo in range(0, len(V), chunk):
        rows = V[lo:lo + chunk]
        rough = lengths - 2 * rows @ C.T
        b = np.argmin(rough, axis=1)
        slack = 1e-9 * (1 + lengths.max() + (rows * rows).sum(axis=1))
        close = np.flatnonzero((rough <= (rough[np.arange(len(b)), b] + slack)[:, None]).sum(axis=1) > 1)
        if len(close):
            b[close] = np.argmin(((rows[close, None, :] - C[None, :, :]) ** 2).sum(axis=2), axis=1)
        best[lo:lo + chunk] = b
        dist[lo:lo + chunk] = ((rows - C[b]) ** 2).sum(axis=1)
    return best, dist


def assign_lists(df: DataFrame, centroids: np.ndarray, list_ids: np.ndarray, vec_col: str = "vector",
                 metric: str = "dot", unit: bool = False) -> DataFrame:
    """Add ``list_id`` (best centroid) and ``score`` (its dot product, or squared distance)."""
    C = np.asarray(centroids, dtype=np.float64)
    ids = np.asarray(list_ids, dtype=np.int64)

    def assign(vectors: pd.Series) -> pd.DataFrame:
        V = vectors_of(vectors, C.shape[1])
        if unit:
            V = unit_rows(V)
        if metric == "dot":
            best, score = nearest_by_dot(V, C)
        else:
            best, score = nearest_by_distance(V, C)
        return pd.DataFrame({"list_id": ids[best].astype(np.int32), "score": score})

    udf = F.pandas_udf(assign, ASSIGN_SCHEMA)
    return df.withColumn("_assigned", udf(F.col(vec_col))).withColumns(
        {"list_id": F.col("_assigned.list_id"), "score": F.col("_assigned.score")}).drop("_assigned")


def packed_units(vectors: DataFrame, dim: int) -> DataFrame:
    """The unit-scaled ``vector`` rows with many in one binary value, which every pass reads as one matrix; ``first`` numbers them."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 40
        for pdf in batches:
            yield pd.DataFrame({"first": [first], "units": [unit_rows(vectors_of(pdf["vector"], dim)).tobytes()]})
            first += len(pdf)
    return vectors.select("vector").mapInPandas(pack, "first long, units binary")


def _matrices(batches: Iterator[pd.DataFrame], dim: int) -> Iterator[tuple[int, np.ndarray]]:
    for pdf in batches:
        for first, units in zip(pdf["first"], pdf["units"]):
            yield first, np.frombuffer(units, np.float64).reshape(-1, dim)


def _partial_sums(batches: Iterator[pd.DataFrame], C: np.ndarray) -> Iterator[pd.DataFrame]:
    k, d = C.shape
    sums = np.zeros((k, d))
    counts = np.zeros(k)
    for _, V in _matrices(batches, d):
        best, _ = nearest_by_distance(V, C)
        sums += np.stack([np.bincount(best, column, k) for column in V.T], axis=1)
        counts += np.bincount(best, minlength=k)
    lists = np.repeat(np.arange(k), d + 1)
    dims = np.tile(np.arange(-1, d), k)
    values = np.concatenate([np.r_[counts[j], sums[j]] for j in range(k)])
    yield pd.DataFrame({"list_id": lists, "dim": dims, "value": values})


def _farthest(batches: Iterator[pd.DataFrame], C: np.ndarray, m: int) -> Iterator[pd.DataFrame]:
    best_rows = []
    for first, V in _matrices(batches, C.shape[1]):
        _, dist = nearest_by_distance(V, C)
        top = np.argsort(-dist, kind="stable")[:m]
        best_rows += [(float(dist[i]), int(first + i), V[i].tolist()) for i in top]
    best_rows.sort(key=lambda r: (-r[0], r[1]))
    for dist, row, vec in best_rows[:m]:
        yield pd.DataFrame({"dist": [dist], "_row": [row], "vector": [vec]})


def lloyd_step(packed: DataFrame, C: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One pass over ``packed_units``: member counts and means of every list under centroids C."""
    k, d = C.shape
    parts = packed.mapInPandas(lambda it: _partial_sums(it, C), "list_id long, dim long, value double")
    agg = parts.groupBy("list_id", "dim").agg(F.sum("value").alias("value")).collect()  # k * (d + 1) rows
    counts = np.zeros(k)
    sums = np.zeros((k, d))
    for lid, dim, val in agg:
        if dim < 0:
            counts[lid] = val
        else:
            sums[lid, dim] = val
    means = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], C)
    return counts, means


def train_centroids(vectors: DataFrame, k: int, seed: int = 7, max_iter: int = 1000,
                    tol: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """k-means over unit-scaled ``vector`` rows until the centroids are a fixed point.

    Returns (centroids as float32, member counts). No list is left empty: an
    empty list is moved to the row farthest from its centroid. If no fixed point
    is found in ``max_iter`` passes, that is an error.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    from shelfsearch.sources.tables import spread

    work = spread(vectors.select("vector"))
    unit = F.pandas_udf(lambda rows: pd.Series(list(unit_rows(np.stack(rows.map(np.asarray)).astype(np.float64))) if len(rows) else [], dtype=object),
                        "array<double>")
    # MLlib reads its input once per pass: materialise the unit-scaled features once.
    scaled = work.select(array_to_vector(unit("vector")).alias("features")).persist(StorageLevel.MEMORY_AND_DISK)
    packed = None
    try:
        model = KMeans(k=k, seed=seed, maxIter=20, tol=1e-6, featuresCol="features").fit(scaled)
        scaled.unpersist()
        C = np.array([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()])
        if len(C) < k:  # fewer distinct points than lists: pad with copies, fixed below
            C = np.vstack([C, np.repeat(C[:1], k - len(C), axis=0)])
        C = C.astype(np.float32).astype(np.float64)
        packed = packed_units(work, C.shape[1]).persist(StorageLevel.MEMORY_AND_DISK)
        for _ in range(max_iter):
            counts, means = lloyd_step(packed, C)
            empty = np.flatnonzero(counts == 0)
            if len(empty):
                far = packed.mapInPandas(lambda it: _farthest(it, C, len(empty)),
                                            "dist double, _row long, vector array<double>").toPandas()
                far = far.sort_values(["dist", "_row"], ascending=[False, True]).head(len(empty))
                for j, vec in zip(empty, far["vector"].values):
                    means[j] = np.asarray(vec, dtype=np.float64)
            new_c = means.astype(np.float32).astype(np.float64)
            shift = np.abs(new_c - C).max()
            C = new_c
            if shift < tol and not len(empty):
                break
        else:
            raise RuntimeError(f"no fixed point of {k} centroids after {max_iter} passes")
        counts, _ = lloyd_step(packed, C)
        return C.astype(np.float32), counts.astype(np.int64)
    finally:
        scaled.unpersist()
        if packed:
            packed.unpersist()


def probe_lists(queries: DataFrame, centroids: np.ndarray, list_ids: np.ndarray, sizes: np.ndarray,
                budget: int, vec_col: str = "vector", output: str = "probe") -> DataFrame:
    """Add the lists each query reads: nearest first, until they hold ``budget`` documents.

    Lists are ordered by centroid-query dot product, ties to the smaller list id;
    the shortest prefix reaching the budget is taken (all lists if none does).
    """
    C = np.asarray(centroids, dtype=np.float64)
    ids = np.asarray(list_ids, dtype=np.int64)
    sz = np.asarray(sizes, dtype=np.int64)

    def probe(vectors: pd.Series) -> pd.Series:
        V = vectors_of(vectors, C.shape[1])
        out = []
        for row in (row for at in row_tiles(len(V), len(C)) for row in sequential_dot(V[at], C)):
            order = np.lexsort((ids, -row))
            cum = np.cumsum(sz[order])
            reach = np.flatnonzero(cum >= budget)
            stop = reach[0] + 1 if len(reach) else len(order)
            out.append(ids[order[:stop]].astype(np.int32))
        return pd.Series(out)

    return queries.withColumn(output, F.pandas_udf(probe, "array<int>")(F.col(vec_col)))


def list_radii(assigned: DataFrame, centroids: np.ndarray, list_ids: np.ndarray, vec_col: str = "vector") -> np.ndarray:
    """Per list, the greatest Euclidean distance of a member (raw vector) from its centroid.

    One small aggregate (one row per list). With it, ``q . d <= q . c + |q| * r``
    bounds the score of every member of a list without reading the list.
    """
    C = np.asarray(centroids, dtype=np.float64)
    ids = np.asarray(list_ids, dtype=np.int64)
    pos = {int(i): j for j, i in enumerate(ids)}

    def dist(vectors: pd.Series, lists: pd.Series) -> pd.Series:
        V = vectors_of(vectors, C.shape[1])
        rows = np.array([pos[int(x)] for x in lists], dtype=np.int64)
        return pd.Series(np.sqrt(((V - C[rows]) ** 2).sum(axis=1)) if len(V) else np.zeros(0))

    udf = F.pandas_udf(dist, "double")
    pdf = assigned.select("list_id", udf(F.col(vec_col), F.col("list_id")).alias("d")) \
        .groupBy("list_id").agg(F.max("d").alias("r")).toPandas()
    radius = np.zeros(len(ids))
    for lid, r in pdf.itertuples(index=False):
        radius[pos[int(lid)]] = r
    return radius


def lists_reaching(queries: DataFrame, centroids: np.ndarray, list_ids: np.ndarray, radius: np.ndarray,
                   floor_col: str = "kth_score", skip_col: str = "probe", vec_col: str = "vector",
                   output: str = "probe_more") -> DataFrame:
    """Lists not yet read whose score bound reaches the query's current k-th best score.

    A null floor (fewer than k hits so far) keeps every unread list.
    """
    C = np.asarray(centroids, dtype=np.float64)
    ids = np.asarray(list_ids, dtype=np.int64)
    R = np.asarray(radius, dtype=np.float64)

    def more(vectors: pd.Series, floors: pd.Series, read: pd.Series) -> pd.Series:
        V = vectors_of(vectors, C.shape[1])
        bound = sequential_dot(V, C) + np.sqrt((V * V).sum(axis=1))[:, None] * R[None, :]
        out = []
        for j in range(len(V)):
            done = set(int(x) for x in (read.iloc[j] if read.iloc[j] is not None else []))
            f = floors.iloc[j]
            keep = np.ones(len(ids), dtype=bool) if f is None or np.isnan(f) else bound[j] >= f - 1e-12
            out.append(np.array([int(i) for i, k in zip(ids, keep) if k and int(i) not in done], dtype=np.int32))
        return pd.Series(out)

    udf = F.pandas_udf(more, "array<int>")
    return queries.withColumn(output, udf(F.col(vec_col), F.col(floor_col), F.col(skip_col)))


def search_lists(indexed: DataFrame, queries: DataFrame, k: int = 5, dim: int = 64, block_rows: int = LIST_ROWS) -> DataFrame:
    """``query_id, rank, doc_id, score``: per query, the best documents of the lists that its ``probe`` names.

    Documents and queries meet by their list, so no query is compared with documents of
    other lists. Both sides of a large list are cut into blocks.
    """
    asked = materialize(queries.select(F.monotonically_increasing_id().alias("pos"), F.col("query_id").cast("long").alias("qid"),
                                       F.col("vector").alias("qvec"), F.explode("probe").alias("list_id")), "askers")
    together = in_cells(indexed.select("list_id", "doc_id", "vector"), asked, "doc_id", "pos", block_rows, block_rows, on="list_id")
    search = Search(k, dim)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "doc_id")
    return (together.mapInPandas(lambda batches: score_cells(batches, search), CANDIDATE_SCHEMA)
            .withColumn("rank", F.row_number().over(best).cast("int"))
            .where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score"))
