"""Diverse hits against a brute-force version, and recall of the search over short codes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from shelfsearch.operators.quantise import add_codes
from shelfsearch.plans.search_jobs import  semantic_search_job
from tests.conftest import rows_of


def brute_diverse(docs, queries, weight, k=5):
    ids, vectors = np.array([d for d, _ in docs]), np.array([v for _, v in docs], dtype=np.float64)
    order = np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    norms = np.linalg.norm(vectors, axis=1)
    unit = vectors / np.where(norms > 0, norms, 1)[:, None]
    out = set()
    for q, query in queries:
        score, taken = vectors @ np.asarray(query, np.float64), []
        for rank in range(1, min(k, len(ids)) + 1):
            like = np.max([unit @ unit[t] for t in taken], axis=0) if taken else np.zeros(len(ids))
            value = np.round(weight * score - (1 - weight) * like, 6)
            value[taken] = -np.inf
            best = int(np.argmax(value))
            taken.append(best)
            out.add((q, rank, int(ids[best]), round(float(score[best]), 5), round(float(value[best]), 5)))
    return out


def test_only_new_documents_are_encoded(spark, tmp_path):
    rng = np.random.default_rng(1)
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 64)))], "doc_id long, vector array<float>")
    root = str(tmp_path / "index")
    first = rows_of(add_codes(docs.where("doc_id < 200"), root))
    # Stored codes stay as they are even if the vectors have changed since.
    changed = docs.withColumn("vector", F.when(F.col("doc_id") < 200, F.transform("vector", lambda x: -x)).otherwise(F.col("vector")))
    both = rows_of(add_codes(changed, root))
    assert len(first) == 200 and len(both) == 300 and set(first) <= set(both) and all(len(code) == 16 for _, code in both)
