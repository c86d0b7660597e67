"""Streaming search and streaming quality counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from shelfsearch.operators import quality, records
from shelfsearch.operators.embedding import HashingEmbedder, embed_queries
from shelfsearch.operators.search import semantic_search
from shelfsearch.sinks.files import committed
from shelfsearch.streaming.ingest import batch_folder


def stream_search_requests(requests: DataFrame, corpus: DataFrame, hits_root: str, checkpoint: str,
                           embedder=None, k: int = 5, trigger: dict | None = None):
    """Answer requests as they arrive against a static corpus (``doc_id, vector``).

    Each micro-batch's hits are written under its batch id (one attempt is
    read per batch), so a restart after a failure answers no request twice.
    """
    embedder = embedder or HashingEmbedder()

    def handle(batch: DataFrame, batch_id: int) -> None:
        queries = embed_queries(batch, embedder)
        hits = semantic_search(corpus, queries, k=k)
        hits.write.parquet(batch_folder(hits_root, batch_id))

    w = requests.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


class NewRejections(StatefulProcessor):
    """Counts the reasons of messages that weren't seen before, for one stretch of a topic partition.

    What was seen is kept as ranges of offsets, so the state grows with the gaps in the
    log and not with its messages.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "starts array<long>, ends array<long>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(rows).drop_duplicates("offset")
        stored = self.seen.get() if self.seen.exists() else ([], [])
        starts, ends = (np.asarray(x, np.int64) for x in stored)
        offsets = batch["offset"].to_numpy(np.int64)
        new = batch[~in_ranges(offsets, starts, ends)]
        if len(new):
            starts, ends = merged_ranges(starts, ends, new["offset"].to_numpy(np.int64))
            self.seen.update((starts.tolist(), ends.tolist()))
        counts = new["reasons"].explode().dropna().value_counts()
        yield pd.DataFrame({"reason": counts.index.astype(object), "n_messages": counts.to_numpy(np.int64)})

    def close(self) -> None:
        pass


def in_ranges(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which offsets lie in one of the sorted ranges; a range's end is its last offset."""
    at = np.searchsorted(starts, offsets, "right") - 1
    return (at >= 0) & (offsets <= np.r_[ends, -1][at])


def merged_ranges(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges with new offsets added; ranges that touch become one."""
    starts, ends = np.r_[starts, offsets], np.r_[ends, offsets]
    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    first = np.r_[True, starts[1:] > ends[:-1] + 1]
    return starts[first], ends[np.r_[first[1:], True]]


#: Offsets of a topic partition whose ranges one state entry holds, so that a busy partition has many.
STRETCH = 1 << 20
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def stream_dead_letter_counts(messages: DataFrame, target: str, checkpoint: str, topic: str = "product_events",
                              trigger: dict | None = None):
    """Running count of distinct rejected messages per reason, kept in checkpointed state.

    Messages are validated where they are read; only positions and reasons are
    shuffled. Each micro-batch adds its new rejections to the table of the one
    before and writes it under its own batch id, so a repeated one changes nothing; the
    newest batch is current. The state is kept in RocksDB.
    """
    spark = messages.sparkSession
    checked = quality.validate_records(records.only_topic(messages, topic)).select(
        "partition", F.floor(F.col("offset") / STRETCH).alias("stretch"), "offset", "reasons")
    counts = checked.groupBy("partition", "stretch").transformWithStateInPandas(
        NewRejections(), "reason string, n_messages long", "Update", "None")

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = [path for number, path in committed(spark, target, "batch_id") if number < batch_id]
        rows = batch.unionByName(spark.read.parquet(before[-1])) if before else batch
        rows.groupBy("reason").agg(F.sum("n_messages").alias("n_messages")).write.parquet(batch_folder(target, batch_id))

    usual = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return (counts.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())
    finally:
        spark.conf.set(STATE_STORE, usual)
