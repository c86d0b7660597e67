"""Sinks: appends, versioned rewrites, streaming writes and topic publishing.

A collection folder is append-only. Rewrites (compaction, upserts, re-embedding)
go to a new version folder beside the old one and become visible only when the
write has finished, so a failed job publishes nothing. Nothing here deletes or
overwrites: retries write fresh attempt folders.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfsearch.spec import ENVELOPE_COLUMNS


def append_collection(df: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None,
                      partition_by: list[str] | None = None) -> None:
    """Insert rows into a collection; nothing is merged, so duplicates are kept."""
    w = df.write.format(fmt).mode("append")
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(target)


def exists(spark: SparkSession, path: str) -> bool:
    """True if a table was ever written to ``path``."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def attempt_path(root: str, prefix: str, number: int) -> str:
    """A new folder for one attempt at writing ``prefix=number`` under ``root``.

    A retried micro-batch or rewrite goes to a fresh attempt folder instead of
    replacing earlier output, so nothing is ever deleted; readers take one
    committed attempt per number, and attempts of the same input are identical.
    """
    return os.path.join(root, f"{prefix}={number:012d}", f"attempt={uuid.uuid4().hex}")


def committed(spark: SparkSession, root: str, prefix: str) -> list[tuple[int, str]]:
    """(number, path) per ``prefix=number`` folder: its first attempt with a _SUCCESS marker."""
    jvm = spark._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    out = []
    for st in fs.listStatus(base):
        name = st.getPath().getName()
        if not (st.isDirectory() and name.startswith(prefix + "=")):
            continue
        done = sorted(a.getPath().toString() for a in fs.listStatus(st.getPath())
                      if a.getPath().getName().startswith("attempt=")
                      and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS")))
        if done:
            out.append((int(name.split("=")[1]), done[0]))
    return sorted(out)


def write_version(df: DataFrame, root: str, version: int, partition_by: list[str] | None = None) -> str:
    """Write one complete version of a table to a new attempt folder; returns its path."""
    path = attempt_path(root, "version", version)
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version under ``root``."""
    versions = committed(spark, root, "version")
    return versions[-1][1] if versions else None


def publish_topic(df: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None,
                  rows_per_file: int | None = None) -> None:
    """Write messages (key, value, topic[, headers]) to a Kafka topic or an envelope folder.

    The Kafka branch needs Spark's Kafka connector and is not covered by this
    repository's tests; envelope folders are.
    """
    if fmt == "kafka":
        w = df.write.format("kafka")
        for k, v in (options or {}).items():
            w = w.option(k, v)
        w.save()
        return
    w = df.write.format(fmt).mode("append")
    if rows_per_file:
        w = w.option("maxRecordsPerFile", str(rows_per_file))
    w.save(target)


def spool_topic(messages: DataFrame, target: str, rows_per_file: int) -> None:
    """Write an archive anew with at most ``rows_per_file`` rows per file.

    A stream over the folder with ``maxFilesPerTrigger=n`` then reads at most
    ``n * rows_per_file`` messages per micro-batch. Every task cuts up what it reads, so
    nothing is shuffled or sorted, and messages keep the order of their archive file.
    """
    messages.select(*ENVELOPE_COLUMNS).write.mode("append").option("maxRecordsPerFile", str(rows_per_file)).parquet(target)


def write_stream(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", mode: str = "append",
                 trigger: dict | None = None, options: dict | None = None):
    """Start a streaming write; the checkpoint makes a restart neither lose nor repeat rows."""
    w = (df.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint)
         .option("path", path))
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


def write_stream_parquet(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Append a stream to a Parquet folder (kept apart from batch writers)."""
    return write_stream(df, path, checkpoint, "parquet", "append", trigger)


def text_envelope(df: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text next to the position columns, for text sinks."""
    from shelfsearch.functions.json import as_text
    return df.select(as_text("key").alias("key_text"), as_text("value").alias("value_text"),
                     "topic", "partition", "offset", "timestamp")
