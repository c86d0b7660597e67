"""Ingest that survives faults: rejected records, restarts and an unreliable model."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsearch.operators import archive, quality, records
from shelfsearch.operators.embedding import HashingEmbedder, embed_or_error
from shelfsearch.plans.ingest import documents, parsed_events, rendered, stored_layout
from shelfsearch.plans.topic_jobs import CHECKPOINT_NAME, product_messages
from shelfsearch.sinks.files import append_collection, attempt_path, committed, exists
from shelfsearch.sources.tables import materialize, read_table, run_dir
from shelfsearch.sources.topics import read_topic_stream
from shelfsearch.spec import ENVELOPE_COLUMNS, POSITION, PRODUCT_TOPIC
from shelfsearch.streaming.ingest import ingest_stream, run_to_end

MAX_ATTEMPTS = 3


def dead_letter_cycle(messages: DataFrame, root: str, max_attempts: int = MAX_ATTEMPTS, embedder=None) -> DataFrame:
    """Ingest what is valid, then repair and replay the rest until it is ingested or parked.

    Each pass leaves its letters, their counts by reason and its documents under
    ``root``, and the next pass reads the letters from there. A pass that an
    earlier run finished isn't done again, so a broken run goes on where it
    stopped and a repeated one changes nothing. Returns a row for each message
    rejected at first: how it ended, and after how many attempts.
    """
    spark = messages.sparkSession
    embedder = embedder or HashingEmbedder()

    def kept(name: str, number: int, make: Callable[[], DataFrame]) -> DataFrame:
        folder = os.path.join(root, name)
        if number not in dict(committed(spark, folder, "pass")):
            make().write.parquet(attempt_path(folder, "pass", number))
        return spark.read.parquet(dict(committed(spark, folder, "pass"))[number])

    def ingested(parsed: DataFrame) -> DataFrame:
        numbered = documents(parsed, embedder).withColumn("doc_id", F.xxhash64(*POSITION))
        return stored_layout(numbered, embedder.model_id)

    checked = kept("checked", 1, lambda: quality.validate_records(messages))
    letters = kept("letters", 1, lambda: quality.dead_letters(checked).dropDuplicates(POSITION))
    kept("counts", 1, lambda: quality.monitor_dead_letters(letters))
    kept("collection", 1, lambda: ingested(records.parse_records(checked.where("valid")).dropDuplicates(POSITION)))
    first = letters.select(*POSITION, F.col("reasons").alias("first_reasons"))
    ended = []
    for number in range(2, max_attempts + 1):
        before = letters
        replayed = kept("replayed", number, lambda: quality.replay_dead_letters(before))
        recovered = replayed.where("status = 'recovered'")
        kept("collection", number, lambda: ingested(recovered))
        ended.append(recovered.select(*POSITION, "status", "attempt", "reasons"))
        letters = kept("letters", number, lambda: quality.still_dead_letters(replayed))
        kept("counts", number, lambda: quality.monitor_dead_letters(letters))
    last = letters.select(*POSITION, F.lit("parked").alias("status"), "attempt", "reasons")
    for recovered in ended:
        last = last.unionByName(recovered)
    return first.join(last, POSITION).select(*POSITION, "first_reasons", "status", "attempt", F.col("reasons").alias("last_reasons"))


def dead_letter_cycle_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """How every rejected product message ended: recovered by a repair, or parked after three attempts."""
    return dead_letter_cycle(product_messages(spark, tables_dir), root or run_dir(spark, "dead-letter-cycle"))


def ingest_across_restarts_job(spark: SparkSession, tables_dir: str, target: str | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    """What each of three runs of one stream ingest adds: two deliveries of the topic, then nothing new.

    The first delivery is what was committed before, the second all later
    messages. They arrive in an inbox beside the checkpoint, each once. All runs share target and
    checkpoint, so each reads only new files, and calling the job again adds nothing.
    """
    out = run_dir(spark, "ingest-across-restarts")
    target, checkpoint = target or os.path.join(out, "collection"), checkpoint or os.path.join(out, "_checkpoint")
    inbox = f"{checkpoint.rstrip('/')}-inbox"
    commits = archive.latest_commits(read_table(spark, tables_dir, "stream_checkpoints"), CHECKPOINT_NAME, PRODUCT_TOPIC)
    arrived = product_messages(spark, tables_dir).join(commits.select("partition", "resume_offset"), "partition", "left")
    early = F.coalesce(F.col("offset") < F.col("resume_offset"), F.lit(False))

    def stored_files() -> DataFrame:
        files = spark.read.parquet(target).select(F.col("_metadata.file_path").alias("file")).distinct()
        return materialize(files, "stored-files")
    known = stored_files() if exists(spark, os.path.join(inbox, "delivery=2")) else None
    added = []
    for run, delivery in enumerate([arrived.where(early), arrived.where(~early), None], 1):
        part = os.path.join(inbox, f"delivery={run}")
        if delivery is not None and not exists(spark, part):
            delivery.select(*ENVELOPE_COLUMNS).write.parquet(part)
        run_to_end(ingest_stream(read_topic_stream(spark, inbox), target, checkpoint))
        stored = spark.read.parquet(target).select("source_partition", "source_offset", F.col("_metadata.file_path").alias("file"))
        new = stored if known is None else stored.join(known, "file", "left_anti")
        added.append(materialize(new.groupBy(F.lit(run).alias("run"), F.col("source_partition").alias("partition")).agg(
            F.count("*").alias("n_documents"), F.min("source_offset").alias("min_offset"), F.max("source_offset").alias("max_offset")), "added"))
        known = stored_files()
    return added[0].unionByName(added[1]).unionByName(added[2])


def ingest_with_quarantine(messages: DataFrame, embedder, target: str, quarantine: str, wait: float = 0.05) -> DataFrame:
    """Ingest product events with a model that may fail: documents go to ``target``, the others to ``quarantine``.

    Returns every message with its ``content`` and either ``vector`` or ``error``.
    """
    embedded = (rendered(parsed_events(messages)).withColumn("_made", embed_or_error(F.col("content"), embedder, wait=wait))
                .withColumns({"vector": F.col("_made.vector"), "error": F.col("_made.error")}).drop("_made"))
    made = materialize(embedded, "embedded")
    stored = made.where("error is null").withColumn("doc_id", F.xxhash64(*POSITION))
    append_collection(stored_layout(stored, embedder.model_id), target)
    failed = messages.join(made.where("error is not null").select(*POSITION, "error").distinct(), POSITION)
    failed.write.mode("append").parquet(quarantine)
    return made.select(*POSITION, "content", "vector", "error")
