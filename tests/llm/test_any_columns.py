"""Corpus operators on tables whose columns have the names of their own helpers, and on texts without spaces. Rows are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfsearch.llm import curriculum, kmeans_tree, order_minhash, sharding, simhash

HELPERS = ["_doc", "_row", "_link", "_group", "_fingerprint", "_found", "_id", "_at", "_place", "_mark", "_source", "size", "source_size",
           "target", "positions", "shard", "slot", "tilt", "before", "weight"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i % 40 if i % 9 else None, f"word{i % 30} of a text {i % 30}", f"s{i % 3}", *[f"{h}{i}" for h in HELPERS]) for i in range(60)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long, text string, source string", *[f"{h} string" for h in HELPERS]]))


def test_helpers_names_are_free(spark, docs):
    mixed = curriculum.mix(docs, time="when")
    assert mixed.columns == [*docs.columns, "when"] and mixed.drop("when").subtract(docs).count() == 0 and mixed.count() > 30
    planned = curriculum.plan_mix(docs)
    assert planned.count() == 60 and sorted(planned.columns) == sorted(docs.columns) and dict(planned.dtypes)["size"] == "bigint"
    kept = simhash.keep_one_per_group(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == 30 and kept.subtract(docs).count() == 0
    placed = sharding.shard_documents(docs.withColumn("link", F.xxhash64("text")), shards=4)
    assert sorted(placed.columns) == sorted([*docs.columns, "link"]) and placed.count() == placed.select("shard", "slot").distinct().count() == 60
    assert placed.drop("shard", "slot", "link").subtract(docs.drop("shard", "slot")).count() == 0


def test_texts_without_spaces_can_be_alike(spark):
    rng = np.random.default_rng(1)
    text = "".join(chr(0x4E00 + int(c)) for c in rng.integers(0, 900, 3000))
    pairs = [("edited", text[:2800] + text[:200]), ("same", text), ("other", text[::-1])]
    df = spark.createDataFrame([(k, text, b) for k, b in pairs] + [("long", "x" * 300_000, "x" * 300_000)], "k string, a string, b string")
    got = dict(df.select("k", order_minhash.likeness(order_minhash.sketch(F.col("a")), order_minhash.sketch(F.col("b")))).collect())
    assert got["same"] == got["long"] == 1 and got["edited"] > 0.6 > 0.1 > got["other"]


def test_vectors_meet_queries_by_block(spark, monkeypatch):
    monkeypatch.setattr(kmeans_tree, "BLOCK_VECTORS", 50)
    monkeypatch.setattr(kmeans_tree, "BLOCK_QUERIES", 7)
    vectors = np.random.default_rng(2).normal(size=(900, 4))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1.0] * 4), (3, vectors[3].tolist())],
                                  "vec_id long, embedding array<double>")
    got = kmeans_tree.search(table, F.col("vec_id") % 30 == 0, 5).collect()
    hit = 0
    for q in range(0, 900, 30):
        best = [i for i in np.argsort(-(vectors @ vectors[q]), kind="stable") if i != q][:5]
        hit += len(set(best) & {r["vec_id"] for r in got if r["query_id"] == q})
    assert hit >= 0.9 * 150
    assert kmeans_tree.search(table.limit(0), F.lit(True), 5).count() == 0


def test_tree_grows_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(kmeans_tree, "SAMPLE", 500)
    monkeypatch.setattr(kmeans_tree, "LEAF_VECTORS", 60)
    monkeypatch.setattr(kmeans_tree, "BRANCH_LEAVES", 10)
    trees = []
    split = kmeans_tree.split_leaves
    monkeypatch.setattr(kmeans_tree, "split_leaves", lambda tree, index: trees.append((tree, split(tree, index))) or trees[-1][1])
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(6000, 6)) + 4 * rng.normal(size=(20, 6))[rng.integers(0, 20, 6000)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = kmeans_tree.search(table, F.col("vec_id") % 100 == 0, 10).collect()
    hit = 0
    for q in range(0, 6000, 100):
        best = [i for i in np.argsort(-(vectors @ vectors[q]), kind="stable") if i != q][:10]
        hit += len(set(best) & {r["vec_id"] for r in got if r["query_id"] == q})
    assert hit >= 0.9 * 600 and len(got) == 600
    (small, grown), = trees
    leaves = grown.leaves_of(vectors)
    sizes = np.bincount(leaves)
    assert len(np.unique(leaves)) > 3 * len(np.unique(small.leaves_of(vectors))) and np.median(sizes[sizes > 0]) <= 60
    assert all(not len(grown.children[leaf]) for leaf in np.unique(leaves)) and len(np.unique(grown.branches()[leaves])) > 8
    assert sorted(grown.visit(vectors[0])) == [n for n, below in enumerate(grown.children) if not len(below)]
