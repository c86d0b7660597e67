"""Appending to a collection keeps every stored row and adds each new document once, with fresh ids."""

from __future__ import annotations

import os

from shelfsearch.plans import collection_jobs
from shelfsearch.plans.topic_sql import DOCUMENTS_SQL

from .conftest import canonical, data_root, duckdb_rows


def test_append_collection_keeps_rows_and_adds_documents(spark):
    tables = os.path.join(data_root(), "sf0.001")
    out = collection_jobs.append_collection_job(spark, tables)
    stored = spark.read.parquet(os.path.join(tables, "product_collection.parquet"))
    cols = collection_jobs.COLLECTION_COLUMNS
    rows = out.select(*cols).collect()
    ids = [r["doc_id"] for r in rows]
    assert len(ids) == len(set(ids))
    old_ids = {r["doc_id"] for r in stored.select("doc_id").collect()}
    old = sorted((tuple(canonical(v) for v in r) for r in rows if r["doc_id"] in old_ids), key=repr)
    assert old == sorted((tuple(canonical(v) for v in r) for r in stored.select(*cols).collect()), key=repr)
    new = [r for r in rows if r["doc_id"] not in old_ids]
    assert min(r["doc_id"] for r in new) > max(old_ids)
    assert {r["model_id"] for r in new} == {"hash-embed-64"}
    got = sorted((canonical(r["source_topic"]), r["source_partition"], r["source_offset"],
                  *[canonical(r[c]) for c in cols[1:15]]) for r in new)
    want = sorted(duckdb_rows(tables, f"select topic, \"partition\", \"offset\", * exclude (topic, \"partition\", \"offset\") "
                                      f"from ({DOCUMENTS_SQL})"))
    assert got == want
