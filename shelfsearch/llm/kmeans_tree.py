"""Nearest neighbours by a hierarchical k-means tree with best-bin-first search.

A tree of centroids is fitted on a bounded sample and every vector belongs to
one leaf. Leaves that turn out large are split further on the executors, each
by its own vectors, so the tree grows with the table. A query opens the most promising branch first, from a priority
queue, until it has seen as many leaves as calibration against exact search
found necessary. A query is sent once to each branch where it visits
leaves, and meets the vectors there in blocks of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsearch.sources.tables import materialize, read_table

#: The tree is fitted on at most so many vectors, drawn by a hash of the id; all vectors are indexed.
SAMPLE = 20_000
BRANCHES = 8
#: Sampled vectors below which a branch isn't split further.
LEAF_SAMPLE = 100
#: Distinct vectors above which a leaf is split further. A tree has about MOST_LEAVES leaves at most (5 MB of
#: 64-wide centroids), so those of a very large table hold more.
LEAF_VECTORS, MOST_LEAVES = 1000, 8192
#: Leaves above which a branch is cut into its own branches, so that queries go only where they visit leaves.
BRANCH_LEAVES = 512
#: Queries on which the number of leaves to visit is calibrated, and the recall that they must reach.
CALIBRATION_QUERIES = 200
RECALL = 0.95
#: Vectors and queries of a branch that one comparison holds.
BLOCK_VECTORS, BLOCK_QUERIES = 2048, 512
#: Hits that a task gathers over its blocks before it hands the best on.
HELD_HITS = 400_000


@dataclass
class Tree:
    """Centroids of all nodes; ``children[i]`` are nodes, or empty for leaf i."""

    centroids: np.ndarray
    children: list[np.ndarray]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, by the nearest centroid at every level."""
        leaf = np.zeros(len(vectors), np.int64)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            below = self.children[node]
            if not len(below) or not len(rows):
                leaf[rows] = node
                continue
            near = _nearest(vectors[rows], self.centroids[below])
            waiting += [(int(child), rows[near == i]) for i, child in enumerate(below)]
        return leaf

    def branches(self) -> np.ndarray:
        """The branch that each node lies under: a child of the root, or a smaller one where that has many leaves."""
        leaves = np.array([not len(below) for below in self.children], int)
        for node in range(len(leaves) - 1, -1, -1):
            leaves[node] += leaves[self.children[node]].sum()
        branch = np.arange(len(self.children))
        for node in range(1, len(self.children)):
            if leaves[node] <= BRANCH_LEAVES:
                branch[self.children[node]] = branch[node]
        return branch

    def grafted(self, parts: dict[int, Tree]) -> Tree:
        """This tree with another in place of each leaf that ``parts`` names."""
        centroids, children, n = [self.centroids], list(self.children), len(self.children)
        for leaf, part in sorted(parts.items()):
            below = [nodes + n - 1 for nodes in part.children]
            children[leaf] = below[0]
            children += below[1:]
            centroids.append(part.centroids[1:])
            n = len(children)
        return Tree(np.concatenate(centroids), children)

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order: of all open branches, the one whose centroid has the largest inner product."""
        worth = self.centroids @ query
        queue = [(-np.inf, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if len(self.children[node]):
                for child in self.children[node].tolist():
                    heapq.heappush(queue, (-worth[child], child))
            else:
                yield node


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids ** 2).sum(axis=1) - 2 * vectors @ centroids.T, axis=1)


def fit_tree(sample: np.ndarray, branches: int = BRANCHES, leaf_sample: int = LEAF_SAMPLE, seed: int = 0) -> Tree:
    """Splits the sample by k-means, again and again, until branches are small."""
    draw = np.random.default_rng(seed)
    centroids, children, waiting = [sample.mean(axis=0)], [np.zeros(0, np.int64)], [(0, sample)]
    while waiting:
        node, points = waiting.pop()
        distinct = np.unique(points, axis=0) if len(points) <= 4 * leaf_sample else points
        if len(distinct) <= leaf_sample:
            continue
        centres = points[draw.choice(len(points), branches, replace=False)]
        for _ in range(15):
            near = _nearest(points, centres)
            filled = np.unique(near)
            centres = np.stack([points[near == i].mean(axis=0) for i in filled])
        near = _nearest(points, centres)
        groups = [points[near == i] for i in range(len(centres))]
        if max(map(len, groups)) == len(points):
            continue
        groups = [(c, g) for c, g in zip(centres, groups) if len(g)]
        children[node] = np.arange(len(centroids), len(centroids) + len(groups))
        for centre, group in groups:
            waiting.append((len(centroids), group))
            centroids.append(centre)
            children.append(np.zeros(0, np.int64))
    return Tree(np.stack(centroids), children)


def split_leaves(tree: Tree, index: DataFrame) -> Tree:
    """The tree with its large leaves split, each by k-means over an even sample of the vectors stored in it."""
    sizes = {r["leaf"]: r["count"] for r in index.groupBy("leaf").count().collect()}
    most = max(LEAF_VECTORS, sum(sizes.values()) // MOST_LEAVES)
    large = [leaf for leaf, n in sizes.items() if n > most]
    if not large:
        return tree
    # A leaf of the fitted tree ends up with about half of LEAF_SAMPLE.
    drawn = F.pmod(F.xxhash64(F.col("ids")[0], F.lit("split")), F.lit(most)) < LEAF_SAMPLE // 2

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        part = fit_tree(_matrix(rows.sort_values("packed")["packed"]))
        return pd.DataFrame({"leaf": rows["leaf"].iloc[:1], "centroids": [part.centroids.tobytes()], "children": [[c.tolist() for c in part.children]]})
    fitted = (index.where(F.col("leaf").isin(large) & drawn).select("leaf", "packed").groupBy("leaf")
              .applyInPandas(fit, "leaf int, centroids binary, children array<array<long>>").collect())
    return tree.grafted({r["leaf"]: Tree(np.frombuffer(r["centroids"]).reshape(len(r["children"]), -1),
                                         [np.array(c, np.int64) for c in r["children"]]) for r in fitted})


def searchable(vector: Column) -> Column:
    """True for vectors that can be compared: not null or empty, every component finite, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(cells) -> np.ndarray:
    return np.frombuffer(b"".join(cells), "<f8").reshape(len(cells), -1)


def _packed(rows: DataFrame, leaves: bool, tree) -> DataFrame:
    """Vectors as bytes of doubles, with their leaf if asked for."""
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = np.stack([np.asarray(v, "<f8") for v in batch["v"]])
                batch = batch.drop(columns="v").assign(packed=[v.tobytes() for v in vectors])
                if leaves:
                    leaf = tree.value.leaves_of(vectors)
                    batch = batch.assign(leaf=leaf, branch=tree.value.branches()[leaf])
                yield batch
    return rows.mapInPandas(of, "ids array<long>, packed binary, leaf int, branch int" if leaves else "query long, packed binary")


def _in_leaves(index: DataFrame, tree) -> DataFrame:
    """The stored vectors with their leaves in another tree."""
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        branch = tree.value.branches()
        for batch in batches:
            if len(batch):
                leaf = tree.value.leaves_of(_matrix(batch["packed"]))
                yield batch.assign(leaf=leaf, branch=branch[leaf])
    return index.mapInPandas(of, index.schema)


def search(vectors: DataFrame, queries: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, <id>, score``: for each row where ``queries`` holds, the k other rows of largest inner product.

    Nearest first, ties to the smaller id, all others if there are fewer than
    k; scores are in double precision. Vectors that are null, zero or not
    finite, or not of the commonest width, take no part, nor do rows with a null id.

    Equal vectors are indexed and searched once. Of their ids only the k + 1
    smallest can be among anyone's k nearest, so a group of copies of any size is one short row.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                            F.coalesce(queries, F.lit(False)).alias("asks")).where(F.col("id").isNotNull() & searchable(F.col("v")))
    width = usable.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    result = f"query_id long, rank int, {id_col} long, score double"
    if width is None:
        return spark.createDataFrame([], result)
    usable = usable.where(F.size("v") == width[0])
    sample = usable.orderBy(F.xxhash64("id")).limit(SAMPLE).select("v").toPandas()["v"]
    tree = fit_tree(np.stack([np.asarray(v, float) for v in sample]))
    shared = spark.sparkContext.broadcast(tree)

    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    distinct = (usable.select("id", "v").withColumn("n", first).where(F.col("n") <= k + 1)
                .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")).select("ids", "v"))
    index = materialize(_packed(distinct, True, shared), "vector-index")
    grown = split_leaves(tree, index)
    if grown is not tree:
        tree, shared = grown, spark.sparkContext.broadcast(grown)
        index = materialize(_in_leaves(index, shared), "grown-index")
    asked = usable.where("asks").select("id", "v")
    numbered = materialize(asked.groupBy("v").agg(F.min("id").alias("query")), "queries")
    packed = materialize(_packed(numbered.select("query", "v"), False, shared), "packed-queries")
    visits = calibrate(index, packed, tree, k)

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        branch = shared.value.branches()
        for batch in batches:
            rows = []
            for query, packed_vector in zip(batch["query"], batch["packed"]):
                visited = np.fromiter((leaf for _, leaf in zip(range(visits), shared.value.visit(np.frombuffer(packed_vector, "<f8")))), int)
                rows += [(query, packed_vector, b, visited[branch[visited] == b]) for b in np.unique(branch[visited]).tolist()]
            yield pd.DataFrame(rows, columns=["query", "packed", "branch", "leaves"])

    # Each block of vectors is a join key of its own, to which the branch's queries are sent.
    blocks = materialize(_blocks(index, F.struct("ids", "packed", "leaf"), F.col("ids")[0], BLOCK_VECTORS, "vectors"), "vector-blocks")
    planned = packed.mapInPandas(plan, "query long, packed binary, branch int, leaves array<int>")
    asking = _blocks(planned, F.struct("query", "packed", "leaves"), F.col("query"), BLOCK_QUERIES, "asking").drop("part")
    asking = asking.join(blocks.select("branch", "part"), "branch")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            for vectors, asking in zip(batch["vectors"], batch["asking"]):
                held.append(_best(vectors, asking, k + 1).drop(columns="leaf"))
                if sum(map(len, held)) > HELD_HITS:
                    held = [_merged(held, k + 1)]
                    if len(held[0]) > HELD_HITS // 2:
                        yield held.pop()
        if held:
            yield _merged(held, k + 1)

    hits = (blocks.join(asking, ["branch", "part"]).select("vectors", "asking").mapInPandas(compare, "query long, ids array<long>, score double")
            .select("query", "score", F.explode("ids").alias("found")))
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "found"))
    nearest = hits.withColumn("n", best).where(F.col("n") <= k + 1).groupBy("query").agg(
        F.sort_array(F.collect_list(F.struct("n", "found", "score"))).alias("hits"))
    # A query's answer is that of its vector without the query itself.
    others = F.slice(F.filter("hits", lambda h: h["found"] != F.col("id")), 1, k)
    return (asked.join(numbered, "v").select("id", "query").join(nearest, "query")
            .select("id", F.posexplode(others).alias("at", "hit"))
            .select(F.col("id").alias("query_id"), (F.col("at") + 1).cast("int").alias("rank"),
                    F.col("hit.found").alias(id_col), F.col("hit.score").alias("score")))


def _blocks(rows: DataFrame, row: Column, key: Column, size: int, name: str) -> DataFrame:
    """``branch, part, name``: the rows of each branch in lists of about ``size``."""
    counts = rows.groupBy("branch").agg(F.ceil(F.count("*") / size).alias("parts"))
    return (rows.join(counts, "branch").groupBy("branch", F.pmod(F.xxhash64(key), F.col("parts")).alias("part"))
            .agg(F.collect_list(row).alias(name)))


def _best(vectors: list[dict], asking: list[dict], k: int) -> pd.DataFrame:
    """The k best of a block of vectors for each of a block of queries; only leaves that a query visits are scored for it."""
    found, queries = _matrix([v["packed"] for v in vectors]), _matrix([q["packed"] for q in asking])
    leaf = np.array([v["leaf"] for v in vectors])
    leaves = np.unique(leaf)
    visited = [np.isin(leaves, q["leaves"]) if "leaves" in q else np.ones(len(leaves), bool) for q in asking]
    scores = np.full((len(asking), len(vectors)), -np.inf)
    for here, visitors in zip(leaves, np.stack(visited, axis=1)):
        rows, columns = np.flatnonzero(visitors), np.flatnonzero(leaf == here)
        scores[np.ix_(rows, columns)] = queries[rows] @ found[columns].T
    k = min(k, len(vectors))
    # Equal scores at the edge all stay, so that ties can go to the smaller id.
    edge = np.partition(scores, -k, axis=1)[:, -k]
    at, where = np.nonzero((scores >= edge[:, None]) & (scores > -np.inf))
    return pd.DataFrame({"query": [asking[i]["query"] for i in at], "ids": [vectors[j]["ids"] for j in where],
                         "leaf": leaf[where], "score": scores[at, where]})


def _merged(hits: list[pd.DataFrame], k: int) -> pd.DataFrame:
    """The k best hits of each query over several blocks, and those equal to the last of them."""
    hits = pd.concat(hits, ignore_index=True)
    hits = hits.iloc[np.lexsort((-hits["score"].to_numpy(), hits["query"].to_numpy()))]
    query, score = hits["query"].to_numpy(), hits["score"].to_numpy()
    start = np.flatnonzero(np.r_[True, query[1:] != query[:-1]][:len(query)])
    size = np.diff(np.r_[start, len(query)])
    return hits[score >= np.repeat(score[start + np.minimum(size, k) - 1], size)]


def calibrate(index: DataFrame, queries: DataFrame, tree: Tree, k: int) -> int:
    """The number of leaves to visit so that sampled queries find ``RECALL`` of their exact neighbours."""
    drawn = queries.orderBy(F.xxhash64("query")).limit(CALIBRATION_QUERIES).toPandas()
    if drawn.empty:
        return 1
    asking = [{"query": i, "packed": v} for i, v in enumerate(drawn["packed"])]

    def exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield _best(batch[["ids", "packed", "leaf"]].to_dict("records"), asking, k + 1).drop(columns="ids")
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    true = (index.mapInPandas(exact, "query long, leaf int, score double").withColumn("n", best)
            .where(F.col("n") <= k + 1).select("query", "leaf").toPandas())
    order = {i: {leaf: n for n, leaf in enumerate(tree.visit(np.frombuffer(v, "<f8")), 1)} for i, v in enumerate(drawn["packed"])}
    needed = np.sort([order[q][leaf] for q, leaf in zip(true["query"], true["leaf"])])
    return int(needed[int(np.ceil(RECALL * len(needed))) - 1])


def kmeans_tree_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector."""
    return search(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)
