"""Ingest across rejected records, restarts and a failing model; values over time; refreshed documents."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from shelfsearch.operators.embedding import HashingEmbedder, call_model
from shelfsearch.plans import collection_jobs, recovery_jobs, topic_jobs
from shelfsearch.sources.collection import read_collection
from shelfsearch.sources.tables import read_table
from shelfsearch.spec import ENVELOPE_SCHEMA
from tests.conftest import duckdb_rows, rows_of

AT = dt.datetime(2026, 3, 2)


def made_up_event(**changes) -> bytes:
    record = {"store_id": 9, "product_id": 200001, "count": 2, "price": 12.5, "size": "small", "ageGroup": "adult", "gender": "female",
              "season": "fall", "fashionType": "casual", "brandName": "Pellago", "baseColor": "blue", "articleType": "hat"}
    return json.dumps({**record, **changes}).encode()


def test_letters_are_recovered_or_parked(spark, tmp_path):
    values = {1: made_up_event(), 2: made_up_event(size=" SMALL "), 3: b"{", 4: made_up_event(price=500), 5: json.dumps(made_up_event().decode()).encode()}
    rows = [(None, v, "product_events", 0, o, AT, 0) for o, v in values.items()] + [(None, b"{", "product_events", 0, 3, AT, 0)]
    messages = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    root = str(tmp_path / "cycle")
    got = rows_of(recovery_jobs.dead_letter_cycle(messages, root))
    assert [(r[2], r[3], r[4], r[5], r[6]) for r in got] == [
        (2, ("enum:size",), "recovered", 1, ()), (3, ("malformed",), "parked", 3, ("malformed",)),
        (4, ("range:price",), "parked", 3, ("range:price",)), (5, ("malformed",), "recovered", 1, ())]
    files = sorted(str(p) for p in tmp_path.rglob("*.parquet"))
    assert rows_of(recovery_jobs.dead_letter_cycle(messages, root)) == got
    assert sorted(str(p) for p in tmp_path.rglob("*.parquet")) == files
    stored = spark.read.option("recursiveFileLookup", "true").parquet(root + "/collection")
    assert sorted(r[0] for r in stored.select("source_offset").collect()) == [1, 2, 5]


def test_restarts_store_each_message_once(spark, sf0001, tmp_path):
    target = str(tmp_path / "collection")
    got = recovery_jobs.ingest_across_restarts_job(spark, sf0001, target, str(tmp_path / "checkpoint")).collect()
    events = topic_jobs.product_messages(spark, sf0001)
    assert {r["run"] for r in got} == {1, 2} and sum(r["n_documents"] for r in got) == events.count()
    first = {r["partition"]: r for r in got if r["run"] == 1}
    lag = {r["partition"]: r["resume_offset"] for r in topic_jobs.checkpoint_lag_job(spark, sf0001).collect()}
    for r in got:
        assert r["max_offset"] < lag[r["partition"]] if r["run"] == 1 else r["min_offset"] >= (lag[r["partition"]] or 0)
    assert set(first) <= {p for p, o in lag.items() if o is not None}
    assert rows_of(spark.read.parquet(target).select("source_partition", "source_offset")) == rows_of(events.select("partition", "offset"))
    assert read_collection(spark, target).where("doc_id is not null").count() == events.count()
    assert recovery_jobs.ingest_across_restarts_job(spark, sf0001, target, str(tmp_path / "checkpoint")).count() == 0
    assert spark.read.parquet(target).count() == events.count()


class _Model:
    """Counts its calls; refuses 'bad', fails once for 'slow' and gives 'short' a short vector."""

    def __init__(self):
        self.calls, self.slow = [], False

    def embed(self, texts: pd.Series) -> list:
        self.calls.append(len(texts))
        if "bad" in set(texts) or ("slow" in set(texts) and not self.slow):
            self.slow |= "slow" in set(texts)
            raise ConnectionError
        return [None if t is None else np.ones(3 if t == "short" else 64) for t in texts]


def test_a_failing_text_costs_no_other():
    model, texts = _Model(), pd.Series(["a", "slow", "b", "bad", "short", None, "c", "d", "e"])
    vectors, errors = call_model(model, texts, HashingEmbedder(batch_size=4), wait=0)
    assert errors == [None, None, None, "refused", "wrong_width", None, None, None, None]
    assert [v is not None for v in vectors] == [True, True, True, False, False, False, True, True, True]
    assert max(model.calls) == 4 and len(model.calls) <= 14


def test_price_history_matches_sql(spark, sf0001):
    assert rows_of(topic_jobs.product_price_history_job(spark, sf0001)) == duckdb_rows(sf0001, topic_jobs.PRICE_PERIODS_SQL)


def test_refreshed_documents_are_not_stale(spark, sf0001, tmp_path):
    root = str(tmp_path / "collection")
    first = collection_jobs.refresh_enriched_documents_job(spark, sf0001, root)
    docs, tags = read_table(spark, sf0001, "product_collection"), read_table(spark, sf0001, "product_tags")
    newer = F.expr("t.updated_at > d.ingested_at and length(trim(t.tag)) > 0 and d.store_id = t.store_id and d.product_id = t.product_id")
    stale = docs.alias("d").join(tags.alias("t"), newer, "left_semi")
    assert rows_of(first.select("doc_id")) == rows_of(stale.select("doc_id")) and first.count()
    assert collection_jobs.refresh_enriched_documents_job(spark, sf0001, root).count() == 0
    newest = spark.read.parquet(collection_jobs.latest_version(spark, root))
    assert newest.count() == docs.count() and ", Tags: " in first.first()["content"]
