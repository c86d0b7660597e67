"""Measured speed of the batch and the stream ingest."""

from __future__ import annotations

import os
import threading
import time
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from shelfsearch.operators.embedding import HashingEmbedder
from shelfsearch.plans.ingest import ingest_messages
from shelfsearch.plans.topic_jobs import MESSAGES_TABLE, messages
from shelfsearch.sources.tables import run_dir, table_path
from shelfsearch.sources.topics import read_topic_stream
from shelfsearch.streaming.ingest import ingest_stream, run_to_end

#: How long the last reports of a stream may take to arrive.
REPORT_SECONDS = 300


class _CountedModel:
    def __init__(self, model, calls) -> None:
        self.model, self.calls = model, calls

    def embed(self, texts: pd.Series) -> list:
        self.calls.add(1)
        return self.model.embed(texts)


@dataclass(frozen=True)
class CountingEmbedder:
    """Another embedder whose calls, repeated ones included, are added to a Spark accumulator."""

    inner: Any
    calls: Any

    def __getattr__(self, name: str):
        if name.startswith("__") or name == "inner":
            raise AttributeError(name)
        return getattr(self.inner, name)

    def open(self) -> _CountedModel:
        return _CountedModel(self.inner.open(), self.calls)


class BatchTimes(StreamingQueryListener):
    """Adds up what the micro-batches of a stream took, however many there are."""

    def __init__(self) -> None:
        self.seconds, self.ended = 0.0, threading.Event()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.seconds += event.progress.durationMs.get("triggerExecution", 0) / 1000

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended.set()


def ingest_throughput_report_job(spark: SparkSession, tables_dir: str, embedder=None) -> DataFrame:
    """Rows a second and model calls per 1,000 rows of both ways to ingest the whole product topic.

    The stream's time is what its micro-batches took by their own reports.
    """
    out = run_dir(spark, "throughput")
    rows = []
    for mode in ("batch", "stream"):
        target, calls = os.path.join(out, mode), spark.sparkContext.accumulator(0)
        counted = CountingEmbedder(embedder or HashingEmbedder(), calls)
        if mode == "batch":
            start = time.perf_counter()
            ingest_messages(messages(spark, tables_dir), target, counted)
            seconds = time.perf_counter() - start
        else:
            times = BatchTimes()
            spark.streams.addListener(times)
            try:
                run_to_end(ingest_stream(read_topic_stream(spark, table_path(tables_dir, MESSAGES_TABLE)), target,
                                         os.path.join(out, "_checkpoint"), counted))
                # Reports arrive in order, after the stream has ended too.
                if not times.ended.wait(REPORT_SECONDS):
                    raise TimeoutError("the stream's reports didn't arrive")
            finally:
                spark.streams.removeListener(times)
            seconds = times.seconds
        rows.append((mode, spark.read.parquet(target).count(), seconds, calls.value))
    measured = spark.createDataFrame(rows, "mode string, n_rows long, seconds double, model_calls long")
    some = F.col("n_rows") > 0
    return measured.select("mode", "n_rows", "seconds", F.when(some, F.col("n_rows") / F.col("seconds")).alias("rows_per_second"),
                           "model_calls", F.when(some, 1000 * F.col("model_calls") / F.col("n_rows")).alias("calls_per_1000_rows"))
