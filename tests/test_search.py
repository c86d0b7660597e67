"""Embedding and top-k search against brute-force versions, with ties and empty queries."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfsearch.operators import search
from shelfsearch.operators.embedding import HashingEmbedder, UnicodeHashingEmbedder, embed_text
from shelfsearch.operators.search import top_k_by_dot


def brute_embed(text, pattern=r"[a-z0-9]+", dim=64):
    if text is None:
        return None
    c = np.zeros(dim)
    for tok in re.findall(pattern, text.lower()):
        c[int(hashlib.md5(tok.encode()).hexdigest()[:8], 16) % dim] += 1
    n = np.sqrt((c * c).sum())
    return (c / n if n else c).astype(np.float32)


TEXTS = ["Extra Large Adult Female Summer , Price: 71.13", "", "   ", None, "ÉTÉ été 冬物 2026", "a a a b",
         "x" * 5000 + " tail"]


def test_hashing_embedder_matches_brute_force(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id long, content string")
    got = {r["id"]: r["vector"] for r in embed_text(df, HashingEmbedder()).collect()}
    for i, t in enumerate(TEXTS):
        want = brute_embed(t)
        if want is None:
            assert got[i] is None
        else:
            assert np.allclose(np.asarray(got[i]), want, rtol=1e-6, atol=1e-7)
            n = np.linalg.norm(np.asarray(got[i], dtype=np.float64))
            assert n == pytest.approx(1.0, abs=1e-6) or n == 0.0


def test_unicode_embedder_tokens(spark):
    df = spark.createDataFrame([(1, "ÉTÉ été 冬物 x1"), (2, "été ÉTÉ X1 冬物")], "id long, content string")
    got = [np.asarray(r["vector"]) for r in embed_text(df, UnicodeHashingEmbedder()).orderBy("id").collect()]
    assert np.allclose(got[0], got[1])
    assert np.count_nonzero(got[0]) >= 3


def brute_topk(D, ids, Q, k, exclude=None):
    out = []
    for j, q in enumerate(Q):
        s = [(float(sum(np.float64(a) * np.float64(b) for a, b in zip(d, q))), int(i)) for d, i in zip(D, ids)
             if exclude is None or i != exclude[j]]
        s.sort(key=lambda t: (-t[0], t[1]))
        out.append(s[:k])
    return out


def test_top_k_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    D = rng.standard_normal((300, 8)).astype(np.float32)
    D[100:110] = D[5]  # identical vectors tie on score; the smaller id wins
    ids = np.arange(300) * 3 + 1
    Q = np.vstack([D[5], np.zeros(8, np.float32), rng.standard_normal((3, 8)).astype(np.float32)])
    corpus = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, D)], "doc_id long, vector array<float>")
    corpus = corpus.repartition(7)
    queries = spark.createDataFrame([(j, q.tolist()) for j, q in enumerate(Q)], "query_id long, vector array<float>")
    hits = top_k_by_dot(corpus, queries, k=5, dim=8).collect()
    got = {}
    for r in hits:
        got.setdefault(r["query_id"], []).append((r["rank"], r["doc_id"], r["score"]))
    want = brute_topk(D, ids, Q, 5)
    for j in range(len(Q)):
        g = sorted(got[j])
        assert [d for _, d, _ in g] == [d for _, d in want[j]]
        assert np.allclose([s for _, _, s in g], [s for s, _ in want[j]], rtol=0, atol=1e-12)
    assert [d for _, d, _ in sorted(got[1])] == sorted(ids)[:5]  # zero query: smallest ids


def test_top_k_blocks_and_self_exclusion(spark):
    rng = np.random.default_rng(5)
    D = rng.standard_normal((120, 4)).astype(np.float32)
    ids = np.arange(120)
    corpus = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, D)], "doc_id long, vector array<float>")
    queries = corpus.withColumnRenamed("doc_id", "query_id")
    hits = top_k_by_dot(corpus, queries, k=3, dim=4, exclude_same_id=True, broadcast_bytes=0).collect()
    want = brute_topk(D, ids, D, 3, exclude=ids)
    got = {}
    for r in hits:
        got.setdefault(r["query_id"], []).append((r["rank"], r["doc_id"]))
    assert len(got) == 120
    for j in range(120):
        assert [d for _, d in sorted(got[j])] == [d for _, d in want[j]]


def test_null_vector_queries_get_no_hits(spark):
    from shelfsearch.operators.search import semantic_search
    corpus = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "doc_id long, vector array<float>")
    queries = spark.createDataFrame([(10, None), (11, [1.0, 0.0])], "query_id long, vector array<float>")
    hits = semantic_search(corpus, queries, k=5, dim=2).collect()
    assert {r["query_id"] for r in hits} == {11}
    assert [r["doc_id"] for r in sorted(hits, key=lambda r: r["rank"])] == [1, 2]
    assert F is not None


def test_near_duplicates_exact_and_recall_with_hot_cluster(spark):
    from shelfsearch.operators.similarity import near_duplicate_pairs
    rng = np.random.default_rng(11)
    base = rng.standard_normal((200, 16))
    hot = base[0] + 0.02 * rng.standard_normal((120, 16))  # a third of the rows: one near-identical cluster
    pairs_of = base[1:40] + 0.03 * rng.standard_normal((39, 16))
    V = np.vstack([base, hot, pairs_of, np.zeros((1, 16))]).astype(np.float32)
    ids = np.arange(len(V)) * 2 + 5
    df = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, V)], "doc_id long, vector array<float>")
    got = {(r["doc_a"], r["doc_b"]): r["cosine"] for r in
           near_duplicate_pairs(df.repartition(5), 0.99, dim=16, max_group=50).collect()}
    U = V.astype(np.float64)
    n = np.linalg.norm(U, axis=1)
    U = np.where(n[:, None] > 0, U / np.where(n > 0, n, 1)[:, None], 0)
    S = U @ U.T
    want = {(int(ids[i]), int(ids[j])): S[i, j] for i in range(len(V)) for j in range(i + 1, len(V))
            if n[i] > 0 and n[j] > 0 and S[i, j] >= 0.99}
    assert len(got) == len(set(got))
    for pair, cos in got.items():
        assert pair in want and abs(cos - want[pair]) < 1e-9
    assert len(want) > 1000
    assert len(got) >= 0.95 * len(want)


def test_trained_centroids_are_a_fixed_point(spark):
    from shelfsearch.operators.index import nearest_by_distance, train_centroids, unit_rows
    rng = np.random.default_rng(21)
    centres = rng.standard_normal((6, 8))
    V = np.vstack([c + 0.1 * rng.standard_normal((40, 8)) for c in centres] + [np.repeat(centres[:1], 30, axis=0)])
    df = spark.createDataFrame([(v.astype(np.float32).tolist(),) for v in V], "vector array<float>").repartition(3)
    C, counts = train_centroids(df, 8)
    U = unit_rows(V.astype(np.float32).astype(np.float64))
    best, _ = nearest_by_distance(U, C.astype(np.float64))
    sizes = np.bincount(best, minlength=8)
    assert (sizes > 0).all() and sizes.sum() == len(V)
    assert (sizes == counts).all()
    means = np.stack([U[best == j].mean(axis=0) for j in range(8)])
    assert np.abs(means - C).max() < 1e-3


def test_hits_carry_display_fields_and_labels(spark):
    from shelfsearch.operators.search import project_hits, semantic_search
    corpus = spark.createDataFrame([(1, [1.0, 0.0], "Pellago", None), (2, [0.0, 1.0], None, 7)],
                                   "doc_id long, vector array<float>, brandName string, store_id int")
    queries = spark.createDataFrame([(5, [0.2, 1.0])], "query_id long, vector array<float>")
    hits = semantic_search(corpus, queries, k=5, dim=2, payload=["brandName", "store_id"])
    shown = project_hits(hits, ["brandName", "store_id"], {"brandName": "Brand", "store_id": "Store ID"})
    assert shown.columns == ["query_id", "rank", "Brand", "Store ID"]
    assert [tuple(r) for r in shown.orderBy("rank").collect()] == [(5, 1, None, 7), (5, 2, "Pellago", None)]


def test_near_duplicates_same_with_small_batches(spark):
    from shelfsearch.operators.similarity import near_duplicate_pairs
    rng = np.random.default_rng(12)
    base = rng.standard_normal((60, 8))
    V = np.vstack([base, base[:30] + 0.01 * rng.standard_normal((30, 8)), np.repeat(base[:1], 25, axis=0)])
    df = spark.createDataFrame([(int(i), v.astype(np.float32).tolist()) for i, v in enumerate(V)],
                               "doc_id long, vector array<float>")
    want = sorted(tuple(r) for r in near_duplicate_pairs(df, 0.99, dim=8, max_group=10).collect())
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, "7")  # groups now span many Arrow batches inside a task
    try:
        got = sorted(tuple(r) for r in near_duplicate_pairs(df, 0.99, dim=8, max_group=10).collect())
    finally:
        spark.conf.set(key, old)
    assert got == want and len(want) > 300


def test_filter_on_vectors_runs_the_model_once(spark):
    df = spark.createDataFrame([(1, "a b"), (2, None)], "id long, content string")
    kept = embed_text(df, HashingEmbedder()).where(F.size("vector") > 0)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert [r["id"] for r in kept.collect()] == [1]


def test_queries_reject_another_model_or_width(spark):
    from shelfsearch.operators.embedding import embed_queries
    q = spark.createDataFrame([(1, "x")], "query_id long, text string")
    with pytest.raises(ValueError, match="does not match collection model"):
        embed_queries(q, UnicodeHashingEmbedder(), collection_model="hash-embed-64")
    with pytest.raises(ValueError, match="width"):
        embed_queries(q, HashingEmbedder(), collection_model="hash-embed-64", collection_dim=32)


def test_infinite_elements_push_no_hit_out(spark):
    corpus = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(6)] + [(9, [float("inf"), 1.0])], "doc_id long, vector array<double>")
    queries = spark.createDataFrame([(1, [0.0, 1.0])], "query_id long, vector array<double>")
    for size in (0, 1 << 20):
        hits = top_k_by_dot(corpus, queries, k=6, dim=2, broadcast_bytes=size, payload=["vector"]).collect()
        assert sorted(r["doc_id"] for r in hits) == [0, 1, 2, 3, 4, 5]


def test_lists_are_searched_from_a_stored_index(spark, sf0001, tmp_path):
    from shelfsearch.plans import search_jobs
    from tests.conftest import duckdb_rows, rows_of
    index = str(tmp_path / "index")
    want = duckdb_rows(sf0001, search_jobs.PROBED_HITS_SQL)
    assert rows_of(search_jobs.vector_search_ann_job(spark, sf0001, index)) == want
    files = sorted(str(p) for p in tmp_path.rglob("*.parquet"))
    assert rows_of(search_jobs.vector_search_ann_job(spark, sf0001, index)) == want
    assert sorted(str(p) for p in tmp_path.rglob("*.parquet")) == files and len(files) <= 64


def test_only_documents_of_its_lists_are_scored_for_a_query(spark):
    from shelfsearch.operators.index import search_lists
    docs = spark.createDataFrame([(i, i % 4, [float(i)] * 2) for i in range(400)], "doc_id long, list_id int, vector array<float>")
    queries = spark.createDataFrame([(1, [1.0, 0.0], [0, 2]), (2, [-1.0, 0.0], [3]), (3, [1.0, 1.0], [])], "query_id long, vector array<float>, probe array<int>")
    for block_rows in (7, 1000):
        got = sorted((r["query_id"], r["rank"], r["doc_id"]) for r in search_lists(docs, queries, k=3, dim=2, block_rows=block_rows).collect())
        assert got == [(1, 1, 398), (1, 2, 396), (1, 3, 394), (2, 1, 3), (2, 2, 7), (2, 3, 11)]


def test_few_pairs_are_summed_exactly(monkeypatch):
    from shelfsearch.operators import search
    rng = np.random.default_rng(8)
    D, Q = rng.standard_normal((20_000, 16)).astype(np.float32), rng.standard_normal((300, 16)).astype(np.float32)
    D[50] *= np.float32(1e20)  # too long for single precision, and so is its score
    D[9_000:9_040] = D[7]
    Q[0], Q[1] = 0, D[7]
    ids = rng.permutation(20_000) + (1 << 60)
    pairs, exact = [], search.dots_of_pairs
    monkeypatch.setattr(search, "dots_of_pairs", lambda V, Q, r, c: pairs.append(len(r)) or exact(V, Q, r, c))
    asked = search.query_set(pd.DataFrame({"pos": range(300), "qid": range(300), "qvec": list(Q)}), 16)
    best = search.BestRows(asked, search.Search(dim=16))
    for lo in range(0, 20_000, 3_000):
        best.add(pd.DataFrame({"doc_id": ids[lo:lo + 3_000], "vector": list(D[lo:lo + 3_000])}))
    found = next(best.found())
    S = search.sequential_dot(D.astype(np.float64), Q.astype(np.float64))
    for q in range(300):
        order = np.lexsort((ids, -S[:, q]))[:5]
        mine = found[found["query_id"] == q]
        assert mine["doc_id"].tolist() == ids[order].tolist() and mine["score"].tolist() == S[order, q].tolist()
    assert sum(pairs) < 0.02 * S.size


def test_long_ids_survive_when_parts_of_the_corpus_meet_blocks_of_queries(spark, monkeypatch):
    from shelfsearch.operators import search
    monkeypatch.setattr(search, "BLOCK_BYTES", 80)  # ten queries of two numbers
    monkeypatch.setattr(search, "PART_BYTES", 400)
    corpus = spark.range(300).selectExpr("id + (1L << 60) as doc_id", "array(double(id), 1D) as vector", "if(id % 2 = 0, id + (1L << 60), 0) as twice")
    queries = spark.range(35).selectExpr("id as query_id", "array(double(id % 2 * 2 - 1), 0D) as vector")
    hits = top_k_by_dot(corpus, queries, k=2, dim=2, broadcast_bytes=0, payload=["twice"]).orderBy("query_id", "rank").collect()
    top = 1 << 60
    up, down = [(top + 299, 0), (top + 298, top + 298)], [(top, top), (top + 1, 0)]
    assert [(r["doc_id"], r["twice"]) for r in hits] == [hit for q in range(35) for hit in (up if q % 2 else down)]


def test_nearest_centroids_by_matrix_product_keep_ties():
    from shelfsearch.operators.index import nearest_by_distance
    rng = np.random.default_rng(4)
    V, C = rng.integers(-2, 3, (3_000, 5)) / 3, rng.integers(-2, 3, (40, 5)) / 3
    distances = ((V[:, None, :] - C[None, :, :]) ** 2).sum(axis=2)
    best, dist = nearest_by_distance(V, C)
    assert (best == np.argmin(distances, axis=1)).all() and (dist == distances.min(axis=1)).all()


def test_index_passes_read_packed_vectors(spark):
    from shelfsearch.operators.index import lloyd_step, packed_units
    docs = spark.createDataFrame([([3.0, 0.0],), ([0.0, 2.0],), ([0.0, 0.0],), ([5.0, 0.0],)], "vector array<float>").repartition(3)
    packed = packed_units(docs, 2)
    assert packed.count() <= 3
    counts, means = lloyd_step(packed, np.array([[1.0, 0.1], [0.0, 0.6], [9.0, 9.0]]))
    assert counts.tolist() == [2, 2, 0] and means.tolist() == [[1.0, 0.0], [0.0, 0.5], [9.0, 9.0]]


def test_exact_sums_of_wide_vectors_take_bounded_memory():
    import tracemalloc

    from shelfsearch.operators.search import dots_of_pairs
    V, Q = np.ones((10, 1536)), np.ones((10, 1536), np.float32)
    pairs = np.arange(20_000) % 10
    tracemalloc.start()
    assert (dots_of_pairs(V, Q, pairs, pairs) == 1536).all()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200 << 20


def test_best_rows_over_many_small_tiles(monkeypatch):
    """Ties, blank queries and rounded scores, with floors that rise from tile to tile."""
    monkeypatch.setattr(search, "TILE_CELLS", 60)
    monkeypatch.setattr(search, "FIRST_ROWS", 16)
    monkeypatch.setattr(search, "MOST_ROWS", 50)
    rng = np.random.default_rng(3)
    V, Q = rng.integers(0, 3, (400, 4)).astype(np.float32), rng.integers(0, 3, (12, 4)).astype(np.float32)
    Q[:3] = 0
    ids, brands = rng.permutation(400), rng.integers(0, 9, 400).astype(str)
    asked = search.query_set(pd.DataFrame({"pos": range(12), "qid": range(12), "qvec": list(Q)}), 4)
    rows = pd.DataFrame({"doc_id": ids, "vector": list(V), "brand": brands})
    for more in ({}, {"decimals": 1}, {"one_per": "brand"}):
        best = search.BestRows(asked, search.Search(k=5, dim=4, **more))
        for lo in range(0, 400, 130):
            best.add(rows.iloc[lo:lo + 130])
        found = pd.concat(best.found()).sort_values(["query_id", "score", "doc_id"], ascending=[True, False, True])
        for q in range(12):
            ranked = rows.assign(score=V.astype(float) @ Q[q]).sort_values(["score", "doc_id"], ascending=[False, True])
            if "one_per" in more:
                ranked = ranked.drop_duplicates("brand")
            assert found.loc[found["query_id"] == q, "doc_id"].tolist() == ranked["doc_id"].head(5).tolist()


def test_many_queries_use_few_tasks(spark, monkeypatch):
    """Each task returns its best rows for every query, so their number must not grow with the files of the corpus."""
    monkeypatch.setattr(search, "CANDIDATE_ROWS", 0)
    corpus = spark.range(400).repartition(100).selectExpr("id as doc_id", "array(1f) as vector")
    queries = spark.createDataFrame([(1, [1.0])], "query_id long, vector array<float>")

    def task(rows, asked):
        from pyspark import TaskContext
        return np.full((len(rows), len(asked.ids)), float(TaskContext.get().partitionId()))
    hits = search.top_k_by_dot(corpus, queries, k=400, dim=1, scorer=task)
    assert hits.count() == 400
    assert hits.select("score").distinct().count() <= 2 * spark.sparkContext.defaultParallelism


def test_many_queries_deal_the_corpus_out_evenly(spark, monkeypatch):
    """A corpus in a single partition is scored by all cores if there are many queries."""
    monkeypatch.setattr(search, "MANY_QUERIES", 2)
    corpus = spark.range(400).coalesce(1).selectExpr("id as doc_id", "array(1f) as vector")
    queries = spark.createDataFrame([(1, [1.0]), (2, [1.0])], "query_id long, vector array<float>")

    def task(rows, asked):
        from pyspark import TaskContext
        return np.full((len(rows), len(asked.ids)), float(TaskContext.get().partitionId()))
    hits = search.top_k_by_dot(corpus, queries, k=400, dim=1, scorer=task)
    shares = [r["count"] for r in hits.where("query_id = 1").groupBy("score").count().collect()]
    assert len(shares) >= spark.sparkContext.defaultParallelism and max(shares) <= 2 * min(shares) and sum(shares) == 400


def test_true_places_of_any_length():
    rng = np.random.default_rng(4)
    for shape in ((0, 3), (1, 7), (5, 8), (40, 13)):
        for share in (0, 0.05, 1):
            mask = rng.random(shape) < share
            assert search.true_places(mask).tolist() == np.flatnonzero(mask).tolist()


def test_many_centroids_take_little_memory_and_keep_ties():
    """Rows meet the centroids a few at a time, so memory doesn't grow with the number of lists."""
    import tracemalloc

    from shelfsearch.operators.index import nearest_by_dot
    rng = np.random.default_rng(6)
    V, C = rng.integers(-2, 3, (3_000, 5)) / 3, rng.integers(-2, 3, (4_000, 5)) / 7
    V[0], V[1, 0] = 0, np.inf
    tracemalloc.start()
    best, score = nearest_by_dot(V, C)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    S = search.sequential_dot(V, C)
    assert (best == np.argmax(S, axis=1)).all() and (score == S.max(axis=1)).all()
    assert peak < S.nbytes / 2


def test_blocks_of_alike_rows_are_passed_over_without_losing_hits(monkeypatch):
    """Blank queries, ties, signs, rounding and groups give the hits of a plain ranking, from far fewer products."""
    from shelfsearch.operators import blocks
    monkeypatch.setattr(search, "BLOCK_QUERIES", 2)
    monkeypatch.setattr(search, "FIRST_ROWS", 64)
    monkeypatch.setattr(search, "BLOCKED_AFTER", 200)
    monkeypatch.setattr(search, "BLOCKED_ROWS", 2_100)
    monkeypatch.setattr(blocks, "PAIRS_AT_ONCE", 100)
    rng = np.random.default_rng(5)
    kinds = rng.integers(0, 2, (40, 12)) * rng.integers(-1, 4, (40, 12))
    V = (kinds[rng.integers(0, 40, 5_000)] + (rng.random((5_000, 12)) < 0.02)).astype(np.float32)
    Q = rng.integers(-1, 3, (30, 12)).astype(np.float32)
    Q[:3] = 0
    ids = rng.permutation(5_000)
    rows = pd.DataFrame({"doc_id": ids, "vector": list(V), "brand": rng.integers(0, 50, 5_000).astype(str)})
    asked = search.query_set(pd.DataFrame({"pos": range(30), "qid": range(30), "qvec": list(Q)}), 12)
    tiles, tile = [], search.BestRows._tile
    monkeypatch.setattr(search.BestRows, "_tile", lambda self, part, V, *rest: tiles.append(len(V)) or tile(self, part, V, *rest))
    for more in ({}, {"decimals": 1}, {"one_per": "brand", "payload": ("brand",)}):
        best = search.BestRows(asked, search.Search(k=5, dim=12, **more))
        for lo in range(0, 5_000, 700):
            best.add(rows.iloc[lo:lo + 700])
        found = pd.concat(best.found()).sort_values(["query_id", "score", "doc_id"], ascending=[True, False, True])
        assert best.seen == 5_000
        for q in range(30):
            ranked = rows.assign(score=V.astype(float) @ Q[q]).sort_values(["score", "doc_id"], ascending=[False, True])
            if "one_per" in more:
                ranked = ranked.drop_duplicates("brand")
            assert found.loc[found["query_id"] == q, "doc_id"].tolist() == ranked["doc_id"].head(5).tolist()
    assert sum(tiles) < 3 * 1_000
