"""Exact top-k search by dot product, for whole tables of queries.

A query set whose vectors take at most ``BROADCAST_BYTES`` is broadcast: each
corpus partition scores its rows against every query in NumPy and keeps only
its own top k per query, so the shuffle carries at most ``partitions * queries
* k`` candidates. A larger query set never passes through the driver: parts of the
corpus stream past blocks of queries on the executors. A
window over the candidates picks the final k per query. Both ways give the same rows.

Scores are dot products in double, summed in element order, so equal vectors
score exactly equal and ties break on the document id. As that sum is slow, a
matrix product in single precision first rules out the rows that can't reach a query's
top k whatever its rounding errors; only the others are summed. A score that is not a
number (an infinite element times zero) is no hit.

Many queries don't even meet most rows: alike rows are put into small blocks, and the greatest
and least elements of a block bound the scores of all its rows (``operators.blocks``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsearch.operators.blocks import Blocks
from shelfsearch.sources.tables import materialize

BROADCAST_BYTES = 32 << 20
#: Bytes of the query vectors that one part of the corpus meets at once; the corpus is copied once for each such block.
BLOCK_BYTES = 128 << 20
#: Bytes of the corpus vectors in one part; the queries are copied once for each part.
PART_BYTES = 512 << 20
TILE_CELLS = 1 << 19  # rows * queries scored at once inside a task, few enough to stay in a core's cache
FIRST_ROWS = 1_024  # rows after which a task first keeps only the best
MOST_ROWS = 8_192
CANDIDATE_ROWS = 4_000_000  # best rows that all tasks may find together, if that leaves enough tasks for all cores
MANY_QUERIES = 1_000  # from so many on, scoring costs more than dealing the corpus out evenly
QUERIES_AT_ONCE = 2_048
BLOCK_QUERIES = 2_000  # from so many on, putting alike rows into blocks costs less than it saves
BLOCKED_AFTER = 4_096  # rows that set the floors which whole blocks have to reach
BLOCKED_ROWS = 65_536  # rows that are put into blocks at once; the more, the more alike are those of a block
PAIR_NUMBERS = 4_000_000  # elements of the vectors of single pairs that are multiplied at once
#: Vectors longer than this are scored without a first pass in single precision, which they could overflow.
LONGEST_ROUGH = 1e15

#: Says which corpus rows (first table) may answer which queries (second): a matrix of rows by queries.
Eligible = Callable[[pd.DataFrame, pd.DataFrame], np.ndarray]

#: Scores corpus rows (first) for all queries of a set: a matrix of rows by queries.
Scorer = Callable[[pd.DataFrame, "QuerySet"], np.ndarray]

#: Turns stored vectors, in whatever form they are kept, into a matrix with a row for each.
Reader = Callable[[pd.Series], np.ndarray]

CANDIDATE_SCHEMA = "query_pos long, query_id long, doc_id long, score double"


def sequential_dot(V: np.ndarray, Q: np.ndarray) -> np.ndarray:
    """``V @ Q.T`` in float64 with each dot product summed in element order; -inf where it is not a number."""
    S = np.zeros((V.shape[0], Q.shape[0]), dtype=np.float64)
    with np.errstate(invalid="ignore"):
        _add_products(S, V, Q)
    S[np.isnan(S)] = -np.inf
    return S


def _add_products(S: np.ndarray, V: np.ndarray, Q: np.ndarray) -> None:
    for i in range(V.shape[1]):
        S += np.multiply.outer(V[:, i], Q[:, i])


def best_k(cols: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int, *carry: np.ndarray, groups: np.ndarray | None = None,
           minor: np.ndarray | None = None):
    """Keep the first k per column (of each group only the first) after ordering by (column, score desc, id asc)."""
    if len(cols) == 0:
        return (cols, ids, scores, *carry)
    order = np.lexsort((ids, -scores, cols) if minor is None else (minor, ids, -scores, cols))
    if groups is not None:
        order = order[~pd.DataFrame({"column": cols[order], "group": groups[order]}).duplicated().to_numpy()]
    cols, ids, scores = cols[order], ids[order], scores[order]
    carry = [x[order] for x in carry]
    start = np.r_[0, np.flatnonzero(np.diff(cols)) + 1]
    first = np.repeat(start, np.diff(np.r_[start, len(cols)]))
    keep = (np.arange(len(cols)) - first) < k
    return (cols[keep], ids[keep], scores[keep], *[x[keep] for x in carry])


def vectors_of(series: pd.Series, dim: int) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, dim), dtype=np.float64)
    return np.stack([np.asarray(v, dtype=np.float64) for v in series.values])


@dataclass
class QuerySet:
    """Collected query vectors, with the other columns of the query rows."""

    pos: np.ndarray        # internal position of each query row
    ids: np.ndarray        # caller's query id (int64)
    vectors: np.ndarray    # (nq, dim), as wide as they were stored
    rows: pd.DataFrame     # the other columns of the query rows

    def part(self, lo: int, hi: int) -> QuerySet:
        return QuerySet(self.pos[lo:hi], self.ids[lo:hi], self.vectors[lo:hi], self.rows.iloc[lo:hi])


def query_set(pdf: pd.DataFrame, dim: int) -> QuerySet:
    """Rows ``pos, qid, qvec`` and whatever else a search needs of its queries."""
    vectors = np.stack(pdf["qvec"].map(np.asarray).values) if len(pdf) else np.zeros((0, dim))
    if vectors.dtype != np.float32:
        vectors = vectors.astype(np.float64)
    return QuerySet(pdf["pos"].to_numpy(dtype=np.int64), pdf["qid"].to_numpy(dtype=np.int64), vectors, pdf.drop(columns="qvec"))


@dataclass(frozen=True)
class Search:
    """What a search compares and keeps; ``top_k_by_dot`` explains the fields."""

    k: int = 5
    dim: int = 64
    id_col: str = "doc_id"
    vec_col: str = "vector"
    exclude_same_id: bool = False
    payload: tuple[str, ...] = ()
    decimals: int | None = None
    one_per: str | None = None
    within: str | None = None
    eligible: Eligible | None = None
    scorer: Scorer | None = None
    reader: Reader | None = None

    def vectors(self, rows: pd.DataFrame) -> np.ndarray:
        stored = rows[self.vec_col]
        return self.reader(stored) if self.reader else vectors_of(stored, self.dim)


def lengths(V: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore", invalid="ignore"):
        return np.sqrt(np.einsum("ij,ij->i", V, V, dtype=np.float64))


def rough_error(dim: int, longest: float, asked: np.ndarray) -> np.ndarray:
    """How far a dot product in single precision can be from the true one, for queries of the lengths ``asked``."""
    return np.where(asked > 0, (dim + 8) * 2.0 ** -24 * longest * asked + dim * 1e-20, 0.0)


def dots_of_pairs(V: np.ndarray, Q: np.ndarray, r: np.ndarray, c: np.ndarray) -> np.ndarray:
    """``sequential_dot`` of single pairs: row ``r[i]`` of V with row ``c[i]`` of Q."""
    out = np.zeros(len(r))
    step = max(1, PAIR_NUMBERS // max(1, V.shape[1]))
    for lo in range(0, len(r), step):
        at = slice(lo, lo + step)
        out[at] += np.cumsum(V[r[at]] * Q[c[at]].astype(np.float64), axis=1)[:, -1]
    return out


def true_places(mask: np.ndarray) -> np.ndarray:
    """``np.flatnonzero`` for a large mask with few places that are true: the others are passed over eight at a time."""
    flat = mask.ravel()
    whole = len(flat) // 8 * 8
    eights = np.flatnonzero(flat[:whole].view(np.uint64) != 0)
    at, place = np.nonzero(flat[:whole].reshape(-1, 8)[eights])
    return np.r_[eights[at] * 8 + place, whole + np.flatnonzero(flat[whole:])]


def same_ids(ids: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places (row, query) at which both ids are equal."""
    order = np.argsort(asked, kind="stable")
    first, last = (np.searchsorted(asked[order], ids, side) for side in ("left", "right"))
    n = last - first
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.repeat(np.arange(len(ids)), n), order[np.repeat(first, n) + within]


class BestRows:
    """The best k rows so far of each query, while a corpus streams past."""

    def __init__(self, queries: QuerySet, search: Search):
        self.queries, self.search = queries, search
        shape = (len(queries.ids), search.k)
        self.scores = np.full(shape, -np.inf)
        self.ids, self.rows = np.zeros(shape, np.int64), np.full(shape, -1, np.int64)
        self.more = [np.empty(shape, object), np.zeros(shape)] if search.one_per else []  # group, order within it
        self.blocks = [(lo, queries.part(lo, lo + QUERIES_AT_ONCE)) for lo in range(0, shape[0], QUERIES_AT_ONCE)]
        self.lengths = lengths(queries.vectors) if search.scorer is None else None
        self.blank = np.flatnonzero(self.lengths == 0) if search.scorer is None else np.zeros(0, np.int64)
        # Where every row may answer every query, all rows are equal to a blank query, and blocks can be passed over.
        self.open = search.scorer is None and search.eligible is None and not search.exclude_same_id
        self.blocked = self.open and shape[0] >= BLOCK_QUERIES and (self.lengths < LONGEST_ROUGH).all()
        self.blocked_after = BLOCKED_AFTER
        self.waiting: list[pd.DataFrame] = []
        self.rounding = 0.0 if search.decimals is None else 0.500001 * 10.0 ** -search.decimals
        self.seen = 0
        self.kept: list[pd.DataFrame] = []  # carried columns of rows that were among the best
        self.limit = 200_000

    def add(self, rows: pd.DataFrame) -> None:
        if not self.blocks:
            return
        if self.blocked:
            self.waiting.append(rows)
            if sum(map(len, self.waiting)) < BLOCKED_ROWS:
                return
            rows, self.waiting = pd.concat(self.waiting), []
        self._add_all(rows)

    def _add_all(self, rows: pd.DataFrame) -> None:
        lo = 0
        while lo < len(rows):
            # The first rows set a floor for each query, which later and larger parts have to reach.
            in_blocks = self.blocked and self.seen >= self.blocked_after
            part = rows.iloc[lo:lo + (BLOCKED_ROWS if in_blocks else min(max(self.seen, FIRST_ROWS), MOST_ROWS))]
            if self.search.scorer:
                self._add(part, None, None)
                lo += len(part)
                continue
            V = self.search.vectors(part)
            long = lengths(V)
            fits = long < LONGEST_ROUGH
            if in_blocks:
                if fits.all() and self._add_blocks(part, V):
                    lo += len(part)
                else:  # Floors that come from more rows may rule out more blocks.
                    self.blocked_after = 2 * self.seen
                continue
            lo += len(part)
            for chosen, longest in ((fits, long[fits].max(initial=0)), (~fits, None)):
                if chosen.all():
                    self._add(part, V, longest)
                elif chosen.any():
                    self._add(part[chosen], V[chosen], longest)

    def _tile(self, part: pd.DataFrame, V: np.ndarray | None, exact: bool, asked: QuerySet, Q: np.ndarray | None) -> np.ndarray:
        """Scores of a few rows for the queries of a block; -inf where a row may not answer a query."""
        s = self.search
        if V is None:
            S = s.scorer(part, asked)
            S[np.isnan(S)] = -np.inf
        else:
            S = sequential_dot(V, Q) if exact else V @ Q
        if s.exclude_same_id:
            S[same_ids(part[s.id_col].to_numpy(dtype=np.int64), asked.ids)] = -np.inf
        if s.eligible is not None:
            np.putmask(S, ~s.eligible(part, asked.rows), -np.inf)
        return S

    def _keys(self, part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
        """Of each row: its id, its group if a query may hit one row of a group only, and what orders rows with equal ids."""
        s = self.search
        return (part[s.id_col].to_numpy(dtype=np.int64), part[s.one_per].to_numpy(dtype=object) if s.one_per else None,
                part[s.within].to_numpy() if s.within else np.zeros(len(part)))

    def _add(self, part: pd.DataFrame, V: np.ndarray | None, longest: float | None) -> None:
        s = self.search
        ids, groups, minor = keys = self._keys(part)
        rough_rows = V.astype(np.float32) if V is not None and longest is not None else None
        equal = self.blank if self.open and rough_rows is not None else self.blank[:0]
        if len(equal):
            self._add_equal(equal, keys)
        step = max(1, TILE_CELLS // min(len(self.queries.ids), QUERIES_AT_ONCE))
        tiles = [slice(at, at + step) for at in range(0, len(part), step)]
        frames = [part.iloc[tile] for tile in tiles] if s.scorer or s.eligible or s.exclude_same_id else [part] * len(tiles)
        distinct = [None if groups is None else ~pd.Series(groups[tile]).duplicated().to_numpy() for tile in tiles]
        for lo, asked in self.blocks:
            at = slice(lo, lo + len(asked.ids))
            exact = rough_rows is None or not (self.lengths[at] < LONGEST_ROUGH).all()
            error = np.zeros(len(asked.ids)) if exact else rough_error(V.shape[1], longest, self.lengths[at])
            rows, Q = V, None
            if V is not None:
                rows, Q = (V, asked.vectors.astype(np.float64)) if exact else (rough_rows, asked.vectors.astype(np.float32).T)
            floor, floor_id = self.scores[at, -1], self.ids[at, -1]
            bound = floor - error - self.rounding
            unfilled = np.flatnonzero(floor == -np.inf)
            near = []
            for tile, frame, first in zip(tiles, frames, distinct):
                S = self._tile(frame, None if rows is None else rows[tile], exact, asked, Q)
                if len(unfilled):
                    best = kth_best(S[:, unfilled] if first is None else S[np.ix_(first, unfilled)], s.k)
                    bound[unfilled] = np.maximum(bound[unfilled], best - 2 * (error + self.rounding)[unfilled])
                least = np.nextafter(bound.astype(S.dtype), S.dtype.type(-np.inf))
                # Where scores are exact and no id is smaller, a row has to be better; else every row would be near a blank query.
                better = (error == 0) & (floor > -np.inf) & (floor_id < ids[tile].min())
                least[better] = np.nextafter(floor[better].astype(S.dtype), S.dtype.type(np.inf))
                least[equal[(equal >= lo) & (equal < at.stop)] - lo] = np.inf
                found = true_places(S >= least)
                if len(found):
                    r, c = np.divmod(found, len(asked.ids))
                    near.append((tile.start + r, c, S.ravel()[found].astype(np.float64)))
            if not near:
                continue
            r, c, rough = map(np.concatenate, zip(*near))
            self._settle(None if exact else V, r, lo + c, rough, error[c], keys)
        self._pass(part)

    def _settle(self, V: np.ndarray | None, r: np.ndarray, c: np.ndarray, rough: np.ndarray, error: np.ndarray, keys: tuple) -> None:
        """Keep those of the pairs (row, query) that are among the best; without V their ``rough`` scores are exact."""
        s, (ids, groups, minor) = self.search, keys
        floor, floor_id = self.scores[c, -1], self.ids[c, -1]
        # Of equal scores the smaller id counts.
        can = (rough > -np.inf) & ((rough + error > floor) | (ids[r] <= floor_id))
        r, c, floor, floor_id = r[can], c[can], floor[can], floor_id[can]
        score = rough[can] if V is None else dots_of_pairs(V, self.queries.vectors, r, c)
        if s.decimals is not None:
            score = np.round(score, s.decimals) + 0.0
        can = (score > floor) | ((score == floor) & (score > -np.inf) & (ids[r] <= floor_id))
        r, c, score = r[can], c[can], score[can]
        if len(r):
            self._merge(c, ids[r], score, self.seen + r, *([groups[r], minor[r]] if s.one_per else []))

    def _add_equal(self, equal: np.ndarray, keys: tuple) -> None:
        """The first rows by id, for queries that score zero with all rows."""
        ids, groups, minor = keys
        first = np.lexsort((minor, ids))
        if groups is not None:
            first = first[~pd.Series(groups[first]).duplicated().to_numpy()]
        first = first[:self.search.k]
        r, c = np.tile(first, len(equal)), np.repeat(equal, len(first))
        self._settle(None, r, c, np.zeros(len(r)), np.zeros(len(r)), keys)

    def _add_blocks(self, part: pd.DataFrame, V: np.ndarray) -> bool:
        """Score only blocks of rows that can reach a query's floor; false, and nothing is done, if that would save too little."""
        asks = np.flatnonzero(self.lengths > 0)
        if not (self.scores[asks, -1] > -np.inf).all():
            return False
        blocks = Blocks(V.astype(np.float32), self.queries.vectors[asks].astype(np.float32))
        error = rough_error(V.shape[1], blocks.longest, self.lengths[asks])

        def least() -> np.ndarray:
            return np.nextafter((self.scores[asks, -1] - error - self.rounding).astype(np.float32), np.float32(-np.inf))
        if not blocks.tell_apart(least()):
            return False
        keys = self._keys(part)
        self._add_equal(self.blank, keys)
        for r, c, rough in blocks.reaching(least):
            self._settle(V, r, asks[c], rough.astype(np.float64), error[c], keys)
        self._pass(part)
        return True

    def _pass(self, part: pd.DataFrame) -> None:
        if self.search.payload:
            self._keep(part[list(self.search.payload)])
        self.seen += len(part)

    def _merge(self, at: np.ndarray, ids: np.ndarray, scores: np.ndarray, *rest: np.ndarray) -> None:
        touched, column = np.unique(at, return_inverse=True)
        stores = [self.rows, *self.more]
        c, place = np.nonzero(self.scores[touched] > -np.inf)
        held = touched[c], place
        rest = [np.concatenate([store[held], new]) for store, new in zip(stores, rest)]
        groups, minor = rest[1:] or (None, None)
        c, ids, scores, *rest = best_k(np.r_[c, column], np.r_[self.ids[held], ids], np.r_[self.scores[held], scores], self.search.k, *rest,
                                       groups=groups, minor=minor)
        start = np.searchsorted(c, c)
        best = touched[c], np.arange(len(c)) - start
        self.scores[touched] = -np.inf
        self.rows[touched] = -1
        for store, values in zip([self.scores, self.ids, *stores], [scores, ids, *rest]):
            store[best] = values

    def _keep(self, part: pd.DataFrame) -> None:
        new = np.unique(self.rows[self.rows >= self.seen])
        if len(new):
            self.kept.append(part.iloc[new - self.seen].set_axis(new))
        if sum(map(len, self.kept)) > self.limit:
            kept = pd.concat(self.kept)
            self.kept = [kept[kept.index.isin(np.unique(self.rows))]]
            self.limit = 2 * len(self.kept[0]) + 200_000

    def found(self) -> Iterator[pd.DataFrame]:
        if self.waiting:
            rows, self.waiting = pd.concat(self.waiting), []
            self._add_all(rows)
        q, place = np.nonzero(self.scores > -np.inf)
        if len(q):
            out = pd.DataFrame({"query_pos": self.queries.pos[q], "query_id": self.queries.ids[q],
                                "doc_id": self.ids[q, place], "score": self.scores[q, place]})
            if self.search.payload:
                carried = pd.concat(self.kept).loc[self.rows[q, place]]
                for col in self.search.payload:
                    out[col] = carried[col].to_numpy()
            yield out


def kth_best(S: np.ndarray, k: int) -> np.ndarray:
    """The k-th highest score of every column; -inf if there are fewer."""
    n = len(S)
    return np.partition(S, n - k, axis=0)[n - k].astype(np.float64) if n >= k else np.full(S.shape[1], -np.inf)


def score_cells(batches: Iterator[pd.DataFrame], search: Search) -> Iterator[pd.DataFrame]:
    """The best rows of each cell of ``in_cells``."""
    cell, asked, best = None, [], None
    for batch in batches:
        cells = batch["_cell"].to_numpy()
        starts = np.flatnonzero(np.r_[True, np.diff(cells) != 0]) if len(cells) else []
        for lo, hi in zip(starts, np.r_[starts[1:], len(cells)].astype(int)):
            run = batch.iloc[lo:hi]
            if cells[lo] != cell:
                if best:
                    yield from best.found()
                cell, asked, best = cells[lo], [], None
            asks = run["_stored"].to_numpy() == 0
            if asks.any():
                mine = run.loc[asks, [c for c in run.columns if c.startswith("_asked_")]]
                asked.append(mine.rename(columns=lambda c: c.removeprefix("_asked_")))
            if not asks.all():
                if best is None:
                    best, asked = BestRows(query_set(pd.concat(asked, ignore_index=True), search.dim), search), []
                best.add(run[~asks])
    if best:
        yield from best.found()


def _absent(field: T.StructField) -> Column:
    """A value for rows that don't have a column; no null in a number, which would turn long ids into doubles."""
    number = isinstance(field.dataType, T.NumericType)
    return F.lit(0 if number else None).cast(field.dataType)


def in_cells(rows: DataFrame, asked: DataFrame, row_key: str, asked_key: str, part_rows: int, block_rows: int, on: str | None = None) -> DataFrame:
    """Corpus rows and queries brought together in cells, one after the other in each task, the queries of a cell first.

    A cell is a part of the corpus with about ``part_rows`` rows and a block of about ``block_rows`` queries;
    every row meets every query once, with ``on`` only those of the same list.
    """
    spark = rows.sparkSession
    key = F.col(on) if on else F.lit(0)
    rows, asked = rows.withColumn("_list", key), asked.withColumn("_list", key)
    sizes = (rows.groupBy("_list").agg(F.count("*").alias("rows")).join(asked.groupBy("_list").agg(F.count("*").alias("asked")), "_list")
             .orderBy("_list").collect())  # one row a list
    plan, cells = [], 0
    for size in sizes:
        blocks = -(-size["asked"] // block_rows)
        tasks = -(-2 * spark.sparkContext.defaultParallelism // (blocks * len(sizes)))
        parts = max(-(-size["rows"] // part_rows), min(tasks, size["rows"]))
        plan.append((size["_list"], cells, parts, blocks))
        cells += parts * blocks
    places = F.broadcast(spark.createDataFrame(plan, "_list int, _first int, _parts int, _blocks int"))

    def number(key: str, of: str) -> Column:
        return F.pmod(F.xxhash64(key), F.col(of)).cast("int")

    def every(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    cell = (F.col("_first") + F.col("_block") * F.col("_parts") + F.col("_part")).alias("_cell")
    stored = rows.join(places, "_list").withColumn("_part", number(row_key, "_parts")).withColumn("_block", every("_blocks"))
    asking = asked.join(places, "_list").withColumn("_block", number(asked_key, "_blocks")).withColumn("_part", every("_parts"))
    of_rows = [f for f in rows.schema if f.name != "_list"]
    of_asked = [f for f in asked.schema if f.name not in ("_list", on)]
    both = (asking.select(cell, F.lit(0).alias("_stored"), *[F.col(f.name).alias(f"_asked_{f.name}") for f in of_asked],
                          *[_absent(f).alias(f.name) for f in of_rows])
            .unionByName(stored.select(cell, F.lit(1).alias("_stored"), *[_absent(f).alias(f"_asked_{f.name}") for f in of_asked],
                                       *[f.name for f in of_rows])))
    tasks = max(1, min(cells, 10_000))
    return both.repartitionById(tasks, F.pmod("_cell", F.lit(tasks)).cast("int")).sortWithinPartitions("_cell", "_stored")


def top_k_by_dot(corpus: DataFrame, queries: DataFrame, k: int = 5, dim: int = 64,
                 id_col: str = "doc_id", vec_col: str = "vector",
                 query_id: str = "query_id", query_vec: str = "vector",
                 exclude_same_id: bool = False,
                 broadcast_bytes: int = BROADCAST_BYTES,
                 payload: tuple[str, ...] | list[str] = (), decimals: int | None = None, one_per: str | None = None,
                 eligible: Eligible | None = None, terms: tuple[str, ...] = (), facts: tuple[str, ...] = (),
                 within: str | None = None, scorer: Scorer | None = None, reader: Reader | None = None) -> DataFrame:
    """Per query row, the k corpus rows with the highest dot product.

    Returns ``query_pos, query_id, rank, doc_id, score``; ``query_pos`` tells
    apart query rows that share an id. ``exclude_same_id`` skips
    corpus rows whose id equals the query id (self-matches). ``payload`` names
    corpus columns carried with each hit, so showing hits needs no second scan.
    ``decimals`` rounds scores before they are compared. ``one_per`` names a
    column of which each value is hit once at most, by its best row;
    ``within`` names one whose smaller value then wins between equal ids and scores.
    ``eligible`` sees the query columns ``terms`` and the corpus columns
    ``facts`` and says which rows may answer which queries. ``scorer`` replaces the
    dot product by another score of the same columns. ``reader`` turns ``vec_col`` into
    vectors if it holds them in another form than an array.
    """
    spark = corpus.sparkSession
    payload = tuple(dict.fromkeys([*payload, *([one_per] if one_per and one_per != id_col else []), *([within] if within else [])]))
    cols = [F.monotonically_increasing_id().alias("pos"), F.col(query_id).cast("long").alias("qid"), F.col(query_vec).alias("qvec")]
    asked = queries.select(*cols, *terms)
    # One row more than fits tells whether the queries have to stay on the executors.
    few = broadcast_bytes // (max(dim, 1) * 8)
    collected = asked.limit(few + 1).toPandas()
    wanted = list(dict.fromkeys([vec_col, *payload, *facts]))
    rows = corpus.select(F.col(id_col).cast("long").alias(id_col), *[c for c in wanted if c != id_col])
    schema = T.StructType(T.StructType.fromDDL(CANDIDATE_SCHEMA).fields + [corpus.schema[c] for c in payload])
    search = Search(k, dim, id_col, vec_col, exclude_same_id, payload, decimals, one_per, within, eligible, scorer, reader)
    if len(collected) <= few:
        shared = spark.sparkContext.broadcast(query_set(collected, dim))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            best = BestRows(shared.value, search)
            for batch in batches:
                best.add(batch)
            yield from best.found()
        # Every task finds k rows a query, so many queries get fewer tasks, each with more of the corpus.
        cores = spark.sparkContext.defaultParallelism
        if len(collected) < MANY_QUERIES:
            dealt = rows.coalesce(max(2 * cores, CANDIDATE_ROWS // max(1, k * len(collected))))
        else:  # Equal shares for all cores, in whatever files the corpus lies; in order of the ids, later rows lose all ties.
            dealt = rows.repartition(cores).sortWithinPartitions(id_col)
        cands = dealt.mapInPandas(run, schema)
    else:
        width = max(dim, 1) * 4
        together = in_cells(rows, materialize(asked, "queries"), id_col, "pos", PART_BYTES // width, BLOCK_BYTES // width)
        cands = together.mapInPandas(lambda batches: score_cells(batches, search), schema)
    order = [F.col("score").desc(), F.col("doc_id").asc(), *([F.col(within).asc()] if within else [])]
    if one_per:
        first = Window.partitionBy("query_pos", "doc_id" if one_per == id_col else one_per).orderBy(*order)
        cands = cands.withColumn("_first", F.row_number().over(first)).where("_first = 1").drop("_first")
    w = Window.partitionBy("query_pos").orderBy(*order)
    return (cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("query_pos", "query_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score", *payload))


def semantic_search(corpus: DataFrame, queries: DataFrame, k: int = 5, dim: int = 64,
                    query_id: str = "query_id", payload: tuple[str, ...] | list[str] = (),
                    decimals: int | None = None) -> DataFrame:
    """Top-k documents per query row: ``query_id, rank, doc_id, score``.

    ``corpus`` holds ``doc_id, vector`` rows that can be scored; queries with a
    null vector get no hits.
    """
    q = queries.where(F.col("vector").isNotNull())
    hits = top_k_by_dot(corpus, q, k=k, dim=dim, query_id=query_id, payload=payload, decimals=decimals)
    return hits.select(F.col("query_id").alias(query_id), "rank", "doc_id", "score", *payload)


def project_hits(hits: DataFrame, fields: list[str], labels: dict[str, str] | None = None,
                 keep: tuple[str, ...] = ("query_id", "rank")) -> DataFrame:
    """Keep the display fields carried with each hit (optionally renamed); drop id, score and vector."""
    labels = labels or {}
    return hits.select(*keep, *[F.col(f).alias(labels.get(f, f)) for f in fields])
