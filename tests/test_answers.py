"""Searches that respect stated limits, name passages, or gather context, against plain Python."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
import regex
from shelfsearch.operators.passages import split_passages
from shelfsearch.operators.search import top_k_by_dot
from shelfsearch.plans.search_jobs import request_vectors, searchable_collection


def _scored(spark, tables):
    docs = searchable_collection(spark, tables).toPandas()
    asks = request_vectors(spark, tables).where("vector is not null").toPandas()
    V, Q = (np.stack([np.asarray(v, float) for v in t["vector"]]) for t in (docs, asks))
    S = np.zeros((len(V), len(Q)))
    for i in range(V.shape[1]):
        S += np.multiply.outer(V[:, i], Q[:, i])
    return docs, asks, S


def test_passages_cover_every_word(spark):
    texts = {1: 0, 2: 1, 3: 200, 4: 201, 5: 360, 6: 361, 7: 1000}
    df = spark.createDataFrame([(i, "  ".join(f"w{j}" for j in range(n))) for i, n in texts.items()] + [(8, None)], "id long, text string")
    got = split_passages(df).collect()
    for i, n in texts.items():
        parts = [r["text"].split(" ") for r in sorted((r for r in got if r["id"] == i), key=lambda r: r["passage"])]
        expected, p = [], 0
        while n:
            expected.append([f"w{j}" for j in range(160 * p, min(n, 160 * p + 200))])
            if 160 * p + 200 >= n:
                break
            p += 1
        assert parts == expected
    assert not [r for r in got if r["id"] == 8]


@pytest.mark.parametrize("broadcast_bytes", [1 << 30, 0])
def test_one_hit_per_group(spark, broadcast_bytes):
    rng = np.random.default_rng(0)
    V, Q = rng.integers(-2, 3, (400, 4)), rng.integers(-2, 3, (7, 4))
    group = np.where(np.arange(400) < 250, 0, rng.integers(1, 9, 400))  # one group holds most rows
    corpus = spark.createDataFrame([(int(i // 2), int(-i), f"g{g}", v.astype(float).tolist()) for i, (g, v) in enumerate(zip(group, V))], "doc_id long, part int, g string, vector array<double>")
    asks = spark.createDataFrame([(i, q.astype(float).tolist()) for i, q in enumerate(Q)], "query_id long, vector array<double>")
    got = top_k_by_dot(corpus.repartition(5), asks, k=4, dim=4, one_per="g", within="part", broadcast_bytes=broadcast_bytes).collect()
    for q in range(7):
        taken, expected = set(), []
        for i in sorted(range(400), key=lambda i: (-(V[i] @ Q[q]), i // 2, -i)):
            if group[i] not in taken and len(expected) < 4:
                taken.add(group[i])
                expected.append((len(expected) + 1, i // 2, -i))
        assert sorted((r["rank"], r["doc_id"], r["part"]) for r in got if r["query_id"] == q) == expected
